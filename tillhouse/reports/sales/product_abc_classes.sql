-- uses: exact_lines, products_clean
WITH revenue AS (
    SELECT product_id, coalesce(sum(net_amount), 0) AS net
    FROM exact_lines FULL JOIN (SELECT DISTINCT product_id FROM products_clean) USING (product_id)
    WHERE product_id IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT product_id, row_number() OVER w AS sales_rank, sum(net) OVER w AS reached,
           sum(net) OVER () AS total
    FROM revenue WHERE net > 0
    WINDOW w AS (ORDER BY net DESC, product_id)
)
SELECT product_id, net::DOUBLE AS net_amount, sales_rank,
       reached::DOUBLE / total AS cumulative_share,
       CASE WHEN sales_rank IS NULL THEN 'N' WHEN reached - net < total * 0.80 THEN 'A'
            WHEN reached - net < total * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM revenue LEFT JOIN ranked USING (product_id)
