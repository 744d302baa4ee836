-- uses: customers_profiled, products_clean, orders_enriched, campaigns_keyed
-- uses: ad_clicks_attributed, returns_refunded, shipments_delay, reviews_clean
-- uses: web_sessions_keyed, cart_activity_keyed
WITH keyed(table_name, key_name, content) AS (
    SELECT 'customers', 'customer_id', to_json(t) FROM customers_profiled t
    UNION ALL SELECT 'products', 'product_id', to_json(t) FROM products_clean t
    UNION ALL SELECT 'orders', 'order_id', to_json(t) FROM orders_enriched t
    UNION ALL SELECT 'campaigns', 'campaign_id', to_json(t) FROM campaigns_keyed t
    UNION ALL SELECT 'ad_clicks', 'click_id', to_json(t) FROM ad_clicks_attributed t
    UNION ALL SELECT 'returns', 'return_id', to_json(t) FROM returns_refunded t
    UNION ALL SELECT 'shipments', 'shipment_id', to_json(t) FROM shipments_delay t
    UNION ALL SELECT 'reviews', 'review_id', to_json(t) FROM reviews_clean t
    UNION ALL SELECT 'web_sessions', 'session_id', to_json(t) FROM web_sessions_keyed t
    UNION ALL SELECT 'cart_activity', 'activity_id', to_json(t) FROM cart_activity_keyed t
), cells AS (
    SELECT *, content ->> key_name AS key_value, unnest(json_keys(content)) AS column_name
    FROM keyed
), repeated AS (
    SELECT table_name, column_name, count(DISTINCT [content ->> column_name]) AS versions
    FROM cells
    WHERE column_name <> key_name AND key_value IS NOT NULL
    GROUP BY table_name, column_name, key_value
    HAVING count(*) > 1
)
SELECT table_name, column_name, count(*) AS repeated_keys,
       count(*) FILTER (versions > 1) AS conflicting_keys
FROM repeated
GROUP BY ALL
