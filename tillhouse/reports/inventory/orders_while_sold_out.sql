-- uses: stock_readings, exact_lines
WITH ordered AS (
    SELECT row_number() OVER () AS line, * FROM exact_lines WHERE quantity > 0
), levels AS (
    SELECT line, product_id, quantity, net_amount, stock_quantity
    FROM ordered JOIN stock_readings USING (product_id)
    WHERE last_updated <= order_date
    QUALIFY row_number() OVER (
        PARTITION BY line, warehouse ORDER BY last_updated DESC, stock_quantity DESC) = 1
), judged AS (
    SELECT line, product_id, quantity, net_amount, max(stock_quantity) <= 0 AS sold_out
    FROM levels GROUP BY ALL
)
SELECT product_id, count(*) AS line_count, count(*) FILTER (sold_out) AS sold_out_lines,
       coalesce(sum(quantity) FILTER (sold_out), 0)::BIGINT AS sold_out_units,
       coalesce(sum(net_amount) FILTER (sold_out), 0)::DOUBLE AS sold_out_amount
FROM judged
GROUP BY product_id
