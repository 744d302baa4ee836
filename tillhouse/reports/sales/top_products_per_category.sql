-- uses: exact_lines, product_categories
WITH yearly AS (
    SELECT year(order_date)::INT AS sales_year, category, product_id,
           coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(net_amount), 0) AS net
    FROM exact_lines LEFT JOIN product_categories USING (product_id)
    WHERE date_key IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT sales_year, category, row_number() OVER (g ORDER BY net DESC, product_id)::INT AS sales_rank,
       product_id, units, net::DOUBLE AS net_amount,
       net::DOUBLE / nullif(sum(net) OVER g, 0) AS category_share
FROM yearly
WINDOW g AS (PARTITION BY sales_year, category)
QUALIFY sales_rank <= 10
