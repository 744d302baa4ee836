-- uses: unique_orders, shipments_delay
WITH dispatches AS (
    SELECT order_id, min(shipment_date)::DATE AS sent FROM shipments_delay
    WHERE shipment_status IN ('Shipped', 'Delivered')
    GROUP BY order_id
), waits AS (
    SELECT order_date::DATE AS placed_on, if(sent < placed_on, placed_on, sent) AS left_on
    FROM unique_orders LEFT JOIN dispatches USING (order_id)
    WHERE order_status <> 'Cancelled'
), days(backlog_day) AS (
    SELECT placed_on FROM waits UNION SELECT left_on FROM waits
)
SELECT backlog_day, count(*) FILTER (placed_on = backlog_day) AS placed,
       count(*) FILTER (left_on = backlog_day) AS dispatched,
       count(*) - dispatched AS waiting
FROM days JOIN waits ON backlog_day BETWEEN placed_on AND coalesce(left_on, 'infinity')
GROUP BY backlog_day
