-- uses: unique_orders, order_touches
SELECT order_id, customer_id, o.net_amount::DOUBLE AS net_amount, click_id, campaign_id,
       ad_platform, click_timestamp
FROM unique_orders o LEFT JOIN order_touches USING (order_id)
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY click_timestamp DESC, click_id DESC, campaign_id DESC, ad_platform DESC) = 1
