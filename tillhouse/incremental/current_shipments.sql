-- uses: shipments_delay
SELECT * FROM shipments_delay
QUALIFY row_number() OVER (
    PARTITION BY shipment_id
    ORDER BY CASE shipment_status WHEN 'Delivered' THEN 1 WHEN 'Shipped' THEN 2
                                  WHEN 'Pending' THEN 3 ELSE 4 END,
             delivery_date DESC, shipment_date DESC, order_id DESC, carrier DESC,
             shipment_status DESC) = 1
