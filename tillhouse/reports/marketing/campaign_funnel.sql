-- uses: distinct_clicks, promoted_products, cart_activity_keyed, unique_orders
WITH clickers AS (
    SELECT campaign_id, product_id, customer_id, min(click_timestamp) AS opens,
           opens + INTERVAL 168 HOUR AS closes
    FROM distinct_clicks LEFT JOIN promoted_products USING (campaign_id)
    GROUP BY campaign_id, product_id, customer_id
), carters AS (
    SELECT *, (
        SELECT min(activity_time) FROM cart_activity_keyed a
        WHERE a.customer_id = c.customer_id AND a.product_id = c.product_id
          AND activity_type = 'add' AND activity_time BETWEEN opens AND closes) AS added
    FROM clickers c
)
SELECT campaign_id, product_id, count(*) AS clicked, count(added) AS carted,
       count(*) FILTER (EXISTS (
           FROM unique_orders o JOIN raw_order_items l USING (order_id)
           WHERE o.customer_id = c.customer_id AND l.product_id = c.product_id
             AND o.order_date BETWEEN added AND closes)) AS bought
FROM carters c
GROUP BY campaign_id, product_id
