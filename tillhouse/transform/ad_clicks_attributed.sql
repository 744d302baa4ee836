-- uses: distinct_clicks, campaigns_keyed, dim_date
SELECT campaign_id, click_id, customer_id, click_time, ad_platform, click_timestamp, product_id,
       discount_percent, dim_date.date_key
FROM distinct_clicks
LEFT JOIN campaigns_keyed USING (campaign_id)
LEFT JOIN dim_date ON date = click_timestamp::DATE
