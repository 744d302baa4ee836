-- uses: stock_readings, exact_lines
WITH levels AS (
    SELECT * FROM stock_readings WHERE last_updated < DATE '2025-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY product_id, warehouse ORDER BY last_updated DESC, stock_quantity DESC) = 1
), sold AS (
    SELECT product_id, sum(quantity) AS units FROM exact_lines
    WHERE quantity > 0 AND DATE '2025-01-01' - order_date::DATE BETWEEN 1 AND 90
    GROUP BY product_id
)
SELECT product_id, count(*) AS warehouse_count, sum(stock_quantity)::BIGINT AS stock,
       coalesce(units, 0)::BIGINT AS units_90_days, 90 * greatest(stock, 0) / units AS days_of_cover
FROM levels LEFT JOIN sold USING (product_id)
GROUP BY product_id, units
