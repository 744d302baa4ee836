-- Cleaned orders with their amounts as decimals.
-- uses: exact_lines, dim_date
WITH typed AS (
    SELECT DISTINCT * REPLACE (TRY_CAST(trim(order_date) AS TIMESTAMP) AS order_date)
    FROM raw_orders
), totals AS (
    SELECT order_id, sum(total_amount) AS total, sum(net_amount) AS net FROM exact_lines GROUP BY 1
)
SELECT typed.*, coalesce(total, 0) AS total_amount, coalesce(net, 0) AS net_amount, date_key
FROM (SELECT * FROM typed WHERE COLUMNS(*) IS NOT NULL) AS typed
LEFT JOIN totals USING (order_id)
LEFT JOIN dim_date ON date = order_date::DATE
