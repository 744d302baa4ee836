-- uses: customers_profiled, products_clean, orders_enriched, ad_clicks_attributed
-- uses: returns_refunded, reviews_clean, web_sessions_keyed, cart_activity_keyed, inventory_clean
WITH limits(table_name, column_name, length_limit) AS (VALUES
    ('customers', 'name', 255), ('customers', 'gender', 10), ('customers', 'email', 255),
    ('customers', 'location', 255), ('customers', 'age_group', 50), ('products', 'name', 255),
    ('products', 'category', 100), ('products', 'brand', 100), ('orders', 'order_status', 50),
    ('web_sessions', 'device_type', 255), ('web_sessions', 'browser', 255),
    ('ad_clicks', 'ad_platform', 255), ('returns', 'reason', 255), ('reviews', 'sentiment', 255),
    ('inventory_logs', 'warehouse', 255), ('cart_activity', 'activity_type', 20)
), contents(table_name, content) AS (
    SELECT 'customers', to_json(t) FROM customers_profiled t
    UNION ALL SELECT 'products', to_json(t) FROM products_clean t
    UNION ALL SELECT 'orders', to_json(t) FROM orders_enriched t
    UNION ALL SELECT 'web_sessions', to_json(t) FROM web_sessions_keyed t
    UNION ALL SELECT 'ad_clicks', to_json(t) FROM ad_clicks_attributed t
    UNION ALL SELECT 'returns', to_json(t) FROM returns_refunded t
    UNION ALL SELECT 'reviews', to_json(t) FROM reviews_clean t
    UNION ALL SELECT 'inventory_logs', to_json(t) FROM inventory_clean t
    UNION ALL SELECT 'cart_activity', to_json(t) FROM cart_activity_keyed t
), lengths AS (
    SELECT limits.*, length(content ->> column_name) AS found
    FROM limits LEFT JOIN contents USING (table_name)
)
SELECT table_name, column_name, length_limit,
       count(*) FILTER (found > length_limit) AS rows_too_long,
       (max(found) FILTER (found > length_limit))::INT AS longest
FROM lengths
GROUP BY ALL
