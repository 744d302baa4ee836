-- uses: basket_members
WITH total AS (SELECT count(DISTINCT order_id) AS n FROM basket_members),
needed AS (SELECT greatest(5, n / 1000) FROM total),
twos AS (
    SELECT order_id, [a.product_id, b.product_id] AS ids
    FROM basket_members a JOIN basket_members b USING (order_id)
    WHERE a.product_id < b.product_id
    QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id) >= (FROM needed)
), threes AS (
    SELECT order_id, list_append(ids, product_id) AS ids
    FROM twos JOIN basket_members USING (order_id)
    WHERE product_id > twos.ids[2]
    QUALIFY count(*) OVER (PARTITION BY twos.ids, product_id) >= (FROM needed)
), fours AS (
    SELECT order_id, list_append(ids, product_id) AS ids
    FROM threes JOIN basket_members USING (order_id)
    WHERE product_id > threes.ids[3]
    QUALIFY count(*) OVER (PARTITION BY threes.ids, product_id) >= (FROM needed)
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size,
       count(*) AS basket_count, count(*) / (FROM total) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY ids
