WITH labels(table_name, column_name, spelling) AS (
    SELECT 'orders', 'order_status', order_status FROM raw_orders
    UNION ALL SELECT 'products', 'category', category FROM raw_products
    UNION ALL SELECT 'products', 'brand', brand FROM raw_products
    UNION ALL SELECT 'returns', 'reason', reason FROM raw_returns
    UNION ALL SELECT 'reviews', 'sentiment', sentiment FROM raw_reviews
    UNION ALL SELECT 'customers', 'gender', gender FROM raw_customers
    UNION ALL SELECT 'customers', 'location', location FROM raw_customers
    UNION ALL SELECT 'inventory_logs', 'warehouse', warehouse FROM raw_inventory_logs
    UNION ALL SELECT 'shipments', 'carrier', carrier FROM raw_shipments
    UNION ALL SELECT 'shipments', 'shipment_status', shipment_status FROM raw_shipments
    UNION ALL SELECT 'ad_clicks', 'ad_platform', ad_platform FROM raw_ad_clicks
    UNION ALL SELECT 'web_sessions', 'device_type', device_type FROM raw_web_sessions
    UNION ALL SELECT 'web_sessions', 'browser', browser FROM raw_web_sessions
    UNION ALL SELECT 'cart_activity', 'activity_type', activity_type FROM raw_cart_activity
), counted AS (
    SELECT *, count(*) AS row_count FROM labels GROUP BY ALL
)
SELECT *, first(spelling) OVER alike AS usual_spelling, first(row_count) OVER alike AS usual_rows
FROM counted
WINDOW alike AS (
    PARTITION BY table_name, column_name,
        translate(trim(spelling, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    ORDER BY row_count DESC, spelling)
QUALIFY spelling <> usual_spelling
