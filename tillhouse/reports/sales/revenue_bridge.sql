-- uses: exact_lines, product_categories
WITH products AS (
    SELECT category,
           coalesce(sum(quantity) FILTER (year(order_date) = 2023), 0) AS u0,
           coalesce(sum(quantity) FILTER (year(order_date) = 2024), 0) AS u1,
           coalesce(sum(net_amount) FILTER (year(order_date) = 2023), 0) AS r0,
           coalesce(sum(net_amount) FILTER (year(order_date) = 2024), 0) AS r1
    FROM exact_lines LEFT JOIN product_categories USING (product_id)
    WHERE year(order_date) IN (2023, 2024) AND quantity > 0
      AND product_id IS NOT NULL AND net_amount IS NOT NULL
    GROUP BY product_id, category
), effects AS (
    SELECT *, if(u0 > 0 AND u1 > 0, ((u1 - u0) * (100 * r0)::BIGINT // u0)::BIGINT, 0) AS cents
    FROM products
)
SELECT category, sum(r0)::DOUBLE AS revenue_before,
       (sum(cents) / 100)::DOUBLE AS volume_effect,
       sum(if(u0 > 0 AND u1 > 0, r1 - r0 - cents * 0.01, 0))::DOUBLE AS price_effect,
       sum(if(u0 = 0, r1, 0))::DOUBLE AS gained_products,
       sum(if(u1 = 0, -r0, 0))::DOUBLE AS lost_products,
       sum(r1)::DOUBLE AS revenue_after
FROM effects
GROUP BY category
