-- uses: unique_orders
SELECT location, count(*) AS order_count,
       count(*) FILTER (order_status = 'Delivered') AS delivered,
       count(*) FILTER (order_status = 'Shipped') AS shipped,
       count(*) FILTER (order_status = 'Pending') AS pending,
       count(*) FILTER (order_status = 'Cancelled') AS cancelled,
       order_count - delivered - shipped - pending - cancelled AS other_status,
       list(net_amount ORDER BY net_amount)[(count(*) + 1) // 2]::DOUBLE AS median_value,
       list(net_amount ORDER BY net_amount)[(9 * count(*) + 9) // 10]::DOUBLE AS p90_value
FROM unique_orders
LEFT JOIN (
    SELECT customer_id, min(location) AS location FROM raw_customers GROUP BY customer_id
) USING (customer_id)
GROUP BY location
