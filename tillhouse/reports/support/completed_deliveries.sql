-- uses: shipments_delay
SELECT * FROM shipments_delay
WHERE shipment_status = 'Delivered' AND shipping_duration >= 0
QUALIFY row_number() OVER (
    PARTITION BY shipment_id ORDER BY delivery_date DESC, shipment_date DESC, carrier DESC) = 1
