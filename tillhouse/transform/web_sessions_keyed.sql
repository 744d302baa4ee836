-- uses: dim_date
WITH typed AS (
    SELECT * REPLACE (
        make_timestamp(session_start // 1000000000 * 1000000) AS session_start,
        make_timestamp(session_end // 1000000000 * 1000000) AS session_end)
    FROM raw_web_sessions
)
SELECT typed.*, date_key FROM typed LEFT JOIN dim_date ON date = session_start::DATE
