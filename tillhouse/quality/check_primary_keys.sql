-- uses: customers_profiled, products_clean, orders_enriched, campaigns_keyed
-- uses: ad_clicks_attributed, returns_refunded, shipments_delay, reviews_clean
-- uses: web_sessions_keyed, cart_activity_keyed
WITH keys(table_name, key_value) AS (
    SELECT 'customers', customer_id FROM customers_profiled
    UNION ALL SELECT 'products', product_id FROM products_clean
    UNION ALL SELECT 'orders', order_id FROM orders_enriched
    UNION ALL SELECT 'campaigns', campaign_id FROM campaigns_keyed
    UNION ALL SELECT 'ad_clicks', click_id FROM ad_clicks_attributed
    UNION ALL SELECT 'returns', return_id FROM returns_refunded
    UNION ALL SELECT 'shipments', shipment_id FROM shipments_delay
    UNION ALL SELECT 'reviews', review_id FROM reviews_clean
    UNION ALL SELECT 'web_sessions', session_id FROM web_sessions_keyed
    UNION ALL SELECT 'cart_activity', activity_id FROM cart_activity_keyed
)
SELECT table_name, key_value, if(key_value IS NULL, 'null_key', 'repeated_key') AS violation,
       count(*) AS row_count
FROM keys
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
