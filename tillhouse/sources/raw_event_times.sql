-- The time of the event that each raw row records.
WITH texts(table_name, moment) AS (
    SELECT 'orders', order_date FROM raw_orders
    UNION ALL SELECT 'order_items', order_date FROM raw_order_items
    UNION ALL SELECT 'products', created_at FROM raw_products
    UNION ALL SELECT 'customers', signup_date FROM raw_customers
    UNION ALL SELECT 'inventory_logs', last_updated FROM raw_inventory_logs
    UNION ALL SELECT 'returns', return_date FROM raw_returns
    UNION ALL SELECT 'shipments', shipment_date FROM raw_shipments
    UNION ALL SELECT 'campaigns', campaign_start_date FROM raw_campaigns
), nanos(table_name, moment) AS (
    SELECT 'ad_clicks', click_time FROM raw_ad_clicks
    UNION ALL SELECT 'reviews', review_date FROM raw_reviews
    UNION ALL SELECT 'web_sessions', session_start FROM raw_web_sessions
    UNION ALL SELECT 'cart_activity', activity_time FROM raw_cart_activity
)
SELECT table_name, TRY_CAST(trim(moment) AS TIMESTAMP) AS event_time FROM texts
UNION ALL SELECT table_name, make_timestamp(moment // 1000) FROM nanos
