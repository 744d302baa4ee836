-- uses: cart_activity_keyed
WITH gaps AS (
    SELECT *, activity_time - lag(activity_time) OVER (
        PARTITION BY customer_id ORDER BY activity_time) AS silence
    FROM cart_activity_keyed
    WHERE customer_id IS NOT NULL AND activity_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (epoch(silence) > 1800) OVER (
        PARTITION BY customer_id ORDER BY activity_time) AS visit
    FROM gaps
)
SELECT customer_id, min(activity_time) AS visit_start, max(activity_time) AS visit_end,
       count(*) AS event_count, count(*) FILTER (activity_type = 'add') AS add_count,
       count(*) FILTER (activity_type = 'checkout') AS checkout_count
FROM numbered
GROUP BY customer_id, visit
