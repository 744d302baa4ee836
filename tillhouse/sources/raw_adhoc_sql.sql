SELECT order_status, count(*) AS order_rows, count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (
           NOT EXISTS (FROM raw_shipments s WHERE s.order_id = o.order_id)) AS without_shipment,
       count(DISTINCT order_id) FILTER (
           EXISTS (FROM raw_returns r WHERE r.order_id = o.order_id)) AS with_return
FROM raw_orders o
GROUP BY order_status
