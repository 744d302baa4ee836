-- The day and calendar key of every row of the tables that carry such a key.
-- uses: order_items_enriched, orders_enriched, returns_refunded, customers_profiled
-- uses: campaigns_keyed, ad_clicks_attributed, web_sessions_keyed, cart_activity_keyed
SELECT 'order_items' AS table_name, order_date::DATE AS row_day, date_key FROM order_items_enriched
UNION ALL SELECT 'orders', order_date::DATE, date_key FROM orders_enriched
UNION ALL SELECT 'returns', return_date::DATE, date_key FROM returns_refunded
UNION ALL SELECT 'customers', signup_date::DATE, date_key FROM customers_profiled
UNION ALL SELECT 'campaigns', campaign_start_date::DATE, date_key FROM campaigns_keyed
UNION ALL SELECT 'ad_clicks', click_timestamp::DATE, date_key FROM ad_clicks_attributed
UNION ALL SELECT 'web_sessions', session_start::DATE, date_key FROM web_sessions_keyed
UNION ALL SELECT 'cart_activity', activity_time::DATE, date_key FROM cart_activity_keyed
