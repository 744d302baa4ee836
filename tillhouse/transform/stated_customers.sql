-- Customer profiles with a missing gender left null.
-- uses: dim_date
WITH typed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(gender, '[mM](\r\n|\r|\n)?') THEN 'Male'
             WHEN regexp_full_match(gender, '[fF](\r\n|\r|\n)?') THEN 'Female'
             ELSE gender END AS gender,
        TRY_CAST(trim(coalesce(date_of_birth, '2000-01-01')) AS TIMESTAMP) AS date_of_birth,
        TRY_CAST(trim(signup_date) AS TIMESTAMP) AS signup_date)
    FROM raw_customers
    WHERE customer_id IS NOT NULL
), bands(low, high) AS (VALUES (18, 28), (29, 38), (39, 48), (49, 58), (59, 70))
SELECT typed.*, (2025 - year(date_of_birth))::INT AS age,
       coalesce(low || '-' || high, 'Other') AS age_group, date_key
FROM typed
LEFT JOIN bands ON 2025 - year(date_of_birth) BETWEEN low AND high
LEFT JOIN dim_date ON date = signup_date::DATE
