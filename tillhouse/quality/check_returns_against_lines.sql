-- uses: returns_refunded, exact_lines
WITH judged AS (
    SELECT r.order_id, r.product_id, count(*) AS return_rows,
           coalesce(sum(refund_amount::DECIMAL(18, 6)), 0)::DOUBLE AS refunded,
           max(net_amount)::DOUBLE AS paid, count(l.order_id) = 0 AS no_line,
           bool_or(return_date < order_date) IS TRUE AS before_order,
           (refunded > paid) IS TRUE AS over_refunded
    FROM returns_refunded r
    LEFT JOIN exact_lines l ON l.order_id = r.order_id AND l.product_id = r.product_id
    GROUP BY r.order_id, r.product_id
)
SELECT * FROM judged WHERE no_line OR before_order OR over_refunded
