-- Cleaned order lines with their amounts as decimals.
-- uses: dim_date
WITH typed AS (
    SELECT order_id, product_id, TRY_CAST(trim(order_date) AS TIMESTAMP) AS order_date, quantity,
           if(isnan(price_each), NULL, price_each) AS price_each,
           if(NOT isnan(discount_percent), discount_percent, 0) AS discount_percent
    FROM raw_order_items
), kept AS (
    SELECT *, quantity * TRY_CAST(price_each::VARCHAR AS DECIMAL(38, 8)) AS gross
    FROM typed
    QUALIFY row_number() OVER (
        PARTITION BY order_id, product_id
        ORDER BY order_date, quantity, price_each, discount_percent) = 1
)
SELECT kept.* EXCLUDE (gross), round(gross, 2) AS total_amount,
       round(gross * (100 - discount_percent::VARCHAR::DECIMAL(18, 8)) * 0.01, 2) AS net_amount,
       date_key
FROM kept LEFT JOIN dim_date ON date = order_date::DATE
