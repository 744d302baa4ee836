-- uses: exact_lines, product_categories
WITH points AS (
    SELECT category, discount_percent AS x, quantity AS y, total_amount - net_amount AS cost
    FROM exact_lines LEFT JOIN product_categories USING (product_id)
    WHERE quantity > 0
)
SELECT category, count(*) AS line_count, coalesce(sum(cost), 0)::DOUBLE AS discount_cost,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation
FROM points
GROUP BY category
