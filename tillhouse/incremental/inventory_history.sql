-- uses: stock_readings
WITH changes AS (
    SELECT product_id, warehouse, last_updated, max(stock_quantity) AS level
    FROM stock_readings
    GROUP BY product_id, warehouse, last_updated
    QUALIFY level IS DISTINCT FROM
        lag(level) OVER (PARTITION BY product_id, warehouse ORDER BY last_updated)
)
SELECT product_id, warehouse, (row_number() OVER w)::INT AS version, level AS stock_quantity,
       last_updated AS valid_from, lead(last_updated) OVER w AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
WINDOW w AS (PARTITION BY product_id, warehouse ORDER BY last_updated)
