SELECT * REPLACE (TRY_CAST(trim(last_updated) AS TIMESTAMP) AS last_updated)
FROM raw_inventory_logs
