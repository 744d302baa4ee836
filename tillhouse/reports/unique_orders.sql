-- One cleaned row per order id, with its amounts as decimals.
-- uses: exact_orders
SELECT * FROM exact_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_date, customer_id, order_status) = 1
