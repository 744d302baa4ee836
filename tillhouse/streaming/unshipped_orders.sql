-- uses: orders_enriched
SELECT DISTINCT order_id, customer_id, order_date, order_date + INTERVAL 72 HOUR AS due_at
FROM orders_enriched o
WHERE order_status <> 'Cancelled' AND NOT EXISTS (
    FROM raw_shipments s
    WHERE s.order_id = o.order_id AND shipment_status IN ('Shipped', 'Delivered')
      AND TRY_CAST(trim(shipment_date) AS TIMESTAMP)
          BETWEEN order_date AND order_date + INTERVAL 72 HOUR)
