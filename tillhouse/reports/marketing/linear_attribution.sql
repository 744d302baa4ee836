-- uses: order_touches
SELECT campaign_id, ad_platform, count(*) AS touches, sum(1 / n) AS credited_orders,
       sum(net_amount::DOUBLE / n) AS credited_revenue
FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS n FROM order_touches)
GROUP BY ALL
