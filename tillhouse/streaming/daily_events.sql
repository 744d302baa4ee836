-- uses: web_sessions_keyed, cart_activity_keyed, reviews_clean
WITH stacked(table_name, customer_id, happened) AS (
    SELECT 'web_sessions', customer_id, session_start FROM web_sessions_keyed
    UNION ALL SELECT 'cart_activity', customer_id, activity_time FROM cart_activity_keyed
    UNION ALL SELECT 'reviews', customer_id, review_date FROM reviews_clean
)
SELECT table_name, happened::DATE AS event_day, count(*) AS row_count,
       count(DISTINCT customer_id) AS customer_count, max(happened) AS latest_event
FROM stacked
GROUP BY ALL
