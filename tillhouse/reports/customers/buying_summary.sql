-- uses: unique_orders
SELECT customer_id, (DATE '2025-01-01' - max(order_date)::DATE)::INT AS recency_days,
       count(*) AS order_count, sum(net_amount)::DOUBLE AS spend
FROM unique_orders
WHERE order_date < DATE '2025-01-01'
GROUP BY customer_id
