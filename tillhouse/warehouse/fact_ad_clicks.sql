-- uses: ad_clicks_attributed
SELECT click_id, campaign_id, customer_id, product_id, ad_platform, click_timestamp,
       discount_percent, date_key
FROM ad_clicks_attributed
