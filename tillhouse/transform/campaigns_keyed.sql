-- uses: dim_date
WITH typed AS (
    SELECT * REPLACE (
        TRY_CAST(trim(campaign_start_date) AS TIMESTAMP) AS campaign_start_date,
        TRY_CAST(trim(campaign_end_date) AS TIMESTAMP) AS campaign_end_date)
    FROM (SELECT DISTINCT * FROM raw_campaigns WHERE campaign_id IS NOT NULL)
)
SELECT typed.*, date_key FROM typed LEFT JOIN dim_date ON date = campaign_start_date::DATE
