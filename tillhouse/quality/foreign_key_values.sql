-- One row per foreign key value in any child row, and whether a parent row has it.
-- uses: customers_profiled, products_clean, orders_enriched, order_items_enriched, campaigns_keyed
-- uses: ad_clicks_attributed, returns_refunded, shipments_delay, reviews_clean, web_sessions_keyed
-- uses: cart_activity_keyed, fact_inventory, dim_warehouse, dim_date, foreign_keys
WITH children(child_table, content) AS (
    SELECT 'customers', to_json(t) FROM customers_profiled t
    UNION ALL SELECT 'orders', to_json(t) FROM orders_enriched t
    UNION ALL SELECT 'order_items', to_json(t) FROM order_items_enriched t
    UNION ALL SELECT 'campaigns', to_json(t) FROM campaigns_keyed t
    UNION ALL SELECT 'ad_clicks', to_json(t) FROM ad_clicks_attributed t
    UNION ALL SELECT 'returns', to_json(t) FROM returns_refunded t
    UNION ALL SELECT 'shipments', to_json(t) FROM shipments_delay t
    UNION ALL SELECT 'reviews', to_json(t) FROM reviews_clean t
    UNION ALL SELECT 'web_sessions', to_json(t) FROM web_sessions_keyed t
    UNION ALL SELECT 'cart_activity', to_json(t) FROM cart_activity_keyed t
    UNION ALL SELECT 'inventory', to_json(t) FROM fact_inventory t
), used AS (
    SELECT child_table, child_column, (content ->> child_column)::BIGINT AS value
    FROM foreign_keys JOIN children USING (child_table)
), known(child_column, value, is_known) AS (
    SELECT 'customer_id', customer_id, true FROM customers_profiled
    UNION SELECT 'product_id', product_id, true FROM products_clean
    UNION SELECT 'order_id', order_id, true FROM orders_enriched
    UNION SELECT 'campaign_id', campaign_id, true FROM campaigns_keyed
    UNION SELECT 'warehouse_id', warehouse_id, true FROM dim_warehouse
    UNION SELECT 'date_key', date_key, true FROM dim_date
)
SELECT used.*, value IS NOT NULL AND is_known IS NULL AS is_orphan
FROM used LEFT JOIN known USING (child_column, value)
