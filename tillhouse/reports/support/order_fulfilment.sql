-- uses: unique_orders, shipments_delay, returns_refunded
SELECT order_id, order_date, count(DISTINCT shipment_id) AS parcel_count,
       min(shipment_date) FILTER (shipment_status IN ('Shipped', 'Delivered')) AS first_shipped,
       max(delivery_date) FILTER (shipment_status = 'Delivered') AS last_delivered,
       min(return_date) AS first_returned,
       CASE WHEN first_returned IS NOT NULL THEN 'returned'
            WHEN last_delivered IS NOT NULL THEN 'delivered'
            WHEN first_shipped IS NOT NULL THEN 'shipped' ELSE 'ordered' END AS stage,
       (last_delivered::DATE - order_date::DATE)::INT AS days_to_deliver
FROM unique_orders
LEFT JOIN shipments_delay USING (order_id)
LEFT JOIN returns_refunded USING (order_id)
GROUP BY order_id, order_date
