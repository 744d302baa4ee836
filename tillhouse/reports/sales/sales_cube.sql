-- uses: exact_lines, exact_orders, product_categories
WITH described AS (
    SELECT date_key // 10000 AS sales_year, category, order_id, net_amount,
           (SELECT min(order_status) FROM exact_orders o WHERE o.order_id = l.order_id)
               AS order_status
    FROM exact_lines l LEFT JOIN product_categories USING (product_id)
)
SELECT grouping(sales_year, category, order_status)::INT AS rolled_up, sales_year, category,
       order_status, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(net_amount), 0)::DOUBLE AS net_amount
FROM described
GROUP BY CUBE (sales_year, category, order_status)
HAVING count(*) > 0
