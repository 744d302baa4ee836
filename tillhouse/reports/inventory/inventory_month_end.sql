-- uses: stock_readings, dim_date
WITH months AS (
    SELECT DISTINCT last_day(date) AS month_end FROM dim_date WHERE year IN (2023, 2024)
), levels AS (
    SELECT * FROM months JOIN stock_readings ON last_updated::DATE <= month_end
    QUALIFY row_number() OVER (
        PARTITION BY month_end, product_id, warehouse
        ORDER BY last_updated DESC, stock_quantity DESC) = 1
)
SELECT month_end, warehouse, count(*) AS product_count,
       count(*) FILTER (stock_quantity <= 0) AS out_of_stock, sum(stock_quantity)::BIGINT AS units
FROM levels
GROUP BY ALL
