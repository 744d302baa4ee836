-- uses: exact_lines, product_categories
SELECT year(order_date)::INT AS year, month(order_date)::INT AS month, category,
       count(DISTINCT order_id) AS order_count, count(*) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(total_amount), 0)::DOUBLE AS total_amount,
       coalesce(sum(net_amount), 0)::DOUBLE AS net_amount
FROM exact_lines LEFT JOIN product_categories USING (product_id)
WHERE date_key IS NOT NULL
GROUP BY ALL
