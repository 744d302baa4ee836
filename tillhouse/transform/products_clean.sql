SELECT * REPLACE (
    round(rating::VARCHAR::DECIMAL(38, 18), 1)::DOUBLE AS rating,
    TRY_CAST(trim(created_at) AS TIMESTAMP) AS created_at)
FROM (SELECT DISTINCT * FROM raw_products WHERE COLUMNS(*) IS NOT NULL)
WHERE NOT isnan(price) AND NOT isnan(rating)
