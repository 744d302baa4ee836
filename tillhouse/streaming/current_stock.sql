-- uses: stock_readings
SELECT *, stock_quantity <= 0 AS out_of_stock
FROM stock_readings
QUALIFY row_number() OVER (
    PARTITION BY product_id, warehouse ORDER BY last_updated DESC, stock_quantity DESC) = 1
