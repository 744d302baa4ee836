-- uses: exact_lines
SELECT order_id, count(*) AS line_count, coalesce(sum(total_amount), 0)::DOUBLE AS total_amount,
       coalesce(sum(net_amount), 0)::DOUBLE AS net_amount
FROM exact_lines
WHERE order_id IS NOT NULL
GROUP BY order_id
