-- uses: products_clean
SELECT product_id, min(category) AS category FROM products_clean GROUP BY product_id
