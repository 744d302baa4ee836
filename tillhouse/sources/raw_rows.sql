-- Every raw row as JSON, which has one column type for all tables.
SELECT 'orders' AS table_name, to_json(t) AS content FROM raw_orders t
UNION ALL SELECT 'order_items', to_json(t) FROM raw_order_items t
UNION ALL SELECT 'products', to_json(t) FROM raw_products t
UNION ALL SELECT 'customers', to_json(t) FROM raw_customers t
UNION ALL SELECT 'inventory_logs', to_json(t) FROM raw_inventory_logs t
UNION ALL SELECT 'returns', to_json(t) FROM raw_returns t
UNION ALL SELECT 'shipments', to_json(t) FROM raw_shipments t
UNION ALL SELECT 'ad_clicks', to_json(t) FROM raw_ad_clicks t
UNION ALL SELECT 'reviews', to_json(t) FROM raw_reviews t
UNION ALL SELECT 'web_sessions', to_json(t) FROM raw_web_sessions t
UNION ALL SELECT 'campaigns', to_json(t) FROM raw_campaigns t
UNION ALL SELECT 'cart_activity', to_json(t) FROM raw_cart_activity t
