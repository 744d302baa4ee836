-- uses: basket_members
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM basket_members)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
       count(*) / a.n AS confidence_ab, count(*) / b.n AS confidence_ba,
       count(*) * (SELECT count(DISTINCT order_id) FROM basket_members) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n
HAVING count(*) >= 3
