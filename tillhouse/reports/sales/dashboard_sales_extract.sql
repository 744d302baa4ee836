-- uses: order_items_enriched, unique_orders, products_clean, customers_profiled, dim_date
SELECT order_id, product_id, l.date_key, quantity, l.net_amount, customer_id, order_status,
       category, brand, location, age_group, is_weekend
FROM order_items_enriched l
LEFT JOIN unique_orders USING (order_id)
LEFT JOIN (
    SELECT DISTINCT ON (product_id) * FROM products_clean ORDER BY product_id, category, brand
) USING (product_id)
LEFT JOIN (
    SELECT DISTINCT ON (customer_id) * FROM customers_profiled
    ORDER BY customer_id, location, age_group
) USING (customer_id)
LEFT JOIN dim_date ON dim_date.date_key = l.date_key
