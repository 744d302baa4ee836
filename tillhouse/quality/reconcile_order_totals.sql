-- uses: exact_orders, exact_lines
WITH headers AS (
    SELECT order_id, count(*) AS n, sum(net_amount) AS net FROM exact_orders GROUP BY order_id
), details AS (
    SELECT order_id, count(*) AS n, sum(net_amount) AS net
    FROM exact_lines WHERE order_id IS NOT NULL GROUP BY order_id
), other_day AS (
    SELECT order_id FROM exact_orders o JOIN exact_lines l USING (order_id)
    WHERE l.order_date::DATE IS DISTINCT FROM o.order_date::DATE
), judged AS (
    SELECT order_id,
           CASE WHEN headers.n IS NULL THEN 'no_order'
                WHEN headers.n > 1 THEN 'repeated_order'
                WHEN details.n IS NULL THEN 'no_lines'
                WHEN order_id IN (FROM other_day) THEN 'day_mismatch' END AS issue,
           coalesce(headers.n, 0) AS order_rows, coalesce(details.n, 0) AS line_rows,
           coalesce(headers.net, 0)::DOUBLE AS order_net,
           coalesce(details.net, 0)::DOUBLE AS line_net
    FROM headers FULL JOIN details USING (order_id)
)
SELECT * FROM judged WHERE issue IS NOT NULL
