-- uses: cart_activity_keyed, unique_orders
WITH added AS (
    SELECT customer_id, product_id, max(activity_time) AS last_added,
           count(DISTINCT activity_time) AS add_count
    FROM cart_activity_keyed
    WHERE activity_type = 'add' AND activity_time < DATE '2025-01-01'
      AND customer_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, (DATE '2025-01-01' - last_added::DATE)::INT AS idle_days
FROM added a
WHERE NOT EXISTS (
    FROM cart_activity_keyed e
    WHERE e.customer_id = a.customer_id AND e.product_id = a.product_id AND activity_type = 'remove'
      AND activity_time >= last_added AND activity_time < DATE '2025-01-01'
) AND NOT EXISTS (
    FROM unique_orders o JOIN raw_order_items l USING (order_id)
    WHERE o.customer_id = a.customer_id AND l.product_id = a.product_id
      AND o.order_date >= last_added AND o.order_date < DATE '2025-01-01'
)
