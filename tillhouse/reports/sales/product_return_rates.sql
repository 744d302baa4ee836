-- uses: exact_lines, returns_refunded
WITH refunds AS (
    SELECT order_id, product_id, count(*) AS n, sum(refund_amount::DECIMAL(18, 2)) AS refund
    FROM returns_refunded GROUP BY ALL
)
SELECT product_id, count(*) AS line_count, count(n) AS returned_lines,
       count(n) / count(*) AS return_rate, coalesce(sum(l.net_amount), 0)::DOUBLE AS net_amount,
       coalesce(sum(refund), 0)::DOUBLE AS refunded,
       (coalesce(sum(l.net_amount), 0) - coalesce(sum(refund), 0))::DOUBLE AS kept_revenue
FROM exact_lines l LEFT JOIN refunds USING (order_id, product_id)
WHERE product_id IS NOT NULL
GROUP BY product_id
