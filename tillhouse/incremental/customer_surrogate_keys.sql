WITH ids AS (
    SELECT customer_id FROM raw_customers UNION SELECT customer_id FROM raw_orders
    UNION SELECT customer_id FROM raw_web_sessions UNION SELECT customer_id FROM raw_ad_clicks
    UNION SELECT customer_id FROM raw_cart_activity
), judged AS (
    SELECT *, NOT EXISTS (
        FROM raw_customers c WHERE c.customer_id = ids.customer_id) AS is_placeholder
    FROM ids WHERE customer_id IS NOT NULL
)
SELECT customer_id, row_number() OVER (ORDER BY is_placeholder, customer_id) AS customer_key,
       is_placeholder
FROM judged
