WITH typed AS (
    SELECT * REPLACE (
        TRY_CAST(trim(shipment_date) AS TIMESTAMP) AS shipment_date,
        TRY_CAST(trim(delivery_date) AS TIMESTAMP) AS delivery_date)
    FROM (SELECT DISTINCT * FROM raw_shipments)
    WHERE shipment_id IS NOT NULL AND order_id IS NOT NULL
)
SELECT *,
       if(shipment_status = 'Pending' OR delivery_date < shipment_date,
          -1, delivery_date::DATE - shipment_date::DATE)::INT AS shipping_duration,
       if(shipment_status = 'Delivered' AND shipping_duration > 4, 1, 0) AS is_delayed_delivery
FROM typed
