-- uses: web_sessions_keyed, cart_activity_keyed
WITH sessions AS (
    SELECT * FROM web_sessions_keyed
    WHERE session_id IS NOT NULL AND customer_id IS NOT NULL AND session_end >= session_start
    QUALIFY row_number() OVER (
        PARTITION BY session_id ORDER BY session_end DESC, session_start, customer_id) = 1
)
SELECT session_id, s.customer_id, count(activity_time) AS event_count,
       count(*) FILTER (activity_type = 'add') AS add_count,
       count(*) FILTER (activity_type = 'checkout') AS checkout_count,
       min(date_diff('second', session_start, activity_time)) AS seconds_to_first_event
FROM sessions s
LEFT JOIN (SELECT DISTINCT * FROM cart_activity_keyed) e
    ON e.customer_id = s.customer_id AND activity_time BETWEEN session_start AND session_end
GROUP BY ALL
