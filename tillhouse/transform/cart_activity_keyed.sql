-- uses: dim_date
WITH typed AS (
    SELECT * REPLACE (make_timestamp(activity_time // 1000000000 * 1000000) AS activity_time)
    FROM raw_cart_activity
)
SELECT typed.*, date_key FROM typed LEFT JOIN dim_date ON date = activity_time::DATE
