-- uses: inventory_clean, dim_warehouse, products_clean
SELECT product_id, warehouse_id, stock_quantity, last_updated
FROM inventory_clean
JOIN products_clean USING (product_id)
JOIN dim_warehouse ON warehouse_location = warehouse
