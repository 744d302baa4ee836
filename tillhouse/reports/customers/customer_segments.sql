-- uses: stated_customers, unique_orders, shipments_delay
WITH people AS (
    SELECT DISTINCT ON (customer_id) * FROM stated_customers ORDER BY customer_id, age_group, gender
), judged AS (
    SELECT *,
           order_id IN (SELECT order_id FROM shipments_delay WHERE shipment_status = 'Delivered')
               AS was_delivered,
           order_id IN (SELECT order_id FROM shipments_delay WHERE is_delayed_delivery = 1)
               AS was_late
    FROM unique_orders
)
SELECT age_group, gender, count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT customer_id) FILTER (order_id IS NOT NULL) AS buyer_count,
       count(order_id) AS order_count, coalesce(sum(net_amount), 0)::DOUBLE AS spend,
       count(*) FILTER (was_delivered) AS delivered_orders,
       count(*) FILTER (was_late) AS delayed_orders,
       delayed_orders / nullif(delivered_orders, 0) AS delayed_rate
FROM people LEFT JOIN judged USING (customer_id)
GROUP BY age_group, gender
