-- uses: order_items_enriched, orders_enriched, products_clean, returns_refunded
-- uses: customers_profiled, campaigns_keyed, ad_clicks_attributed, inventory_clean
-- uses: shipments_delay, reviews_clean, web_sessions_keyed, cart_activity_keyed
SELECT 'order_items' AS table_name, (SELECT count(*) FROM raw_order_items) AS rows_in,
       count(*) AS rows_out, count(*) - count(date_key) AS rows_without_date_key
FROM order_items_enriched
UNION ALL SELECT 'orders', (SELECT count(*) FROM raw_orders),
       count(*), count(*) - count(date_key) FROM orders_enriched
UNION ALL SELECT 'returns', (SELECT count(*) FROM raw_returns),
       count(*), count(*) - count(date_key) FROM returns_refunded
UNION ALL SELECT 'customers', (SELECT count(*) FROM raw_customers),
       count(*), count(*) - count(date_key) FROM customers_profiled
UNION ALL SELECT 'campaigns', (SELECT count(*) FROM raw_campaigns),
       count(*), count(*) - count(date_key) FROM campaigns_keyed
UNION ALL SELECT 'ad_clicks', (SELECT count(*) FROM raw_ad_clicks),
       count(*), count(*) - count(date_key) FROM ad_clicks_attributed
UNION ALL SELECT 'web_sessions', (SELECT count(*) FROM raw_web_sessions),
       count(*), count(*) - count(date_key) FROM web_sessions_keyed
UNION ALL SELECT 'cart_activity', (SELECT count(*) FROM raw_cart_activity),
       count(*), count(*) - count(date_key) FROM cart_activity_keyed
UNION ALL SELECT 'products', (SELECT count(*) FROM raw_products), count(*), NULL FROM products_clean
UNION ALL SELECT 'inventory_logs', (SELECT count(*) FROM raw_inventory_logs),
       count(*), NULL FROM inventory_clean
UNION ALL SELECT 'shipments', (SELECT count(*) FROM raw_shipments),
       count(*), NULL FROM shipments_delay
UNION ALL SELECT 'reviews', (SELECT count(*) FROM raw_reviews), count(*), NULL FROM reviews_clean
