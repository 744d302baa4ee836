-- uses: raw_event_times, dim_date
WITH counted AS (
    SELECT table_name, date_key, count(*) AS n
    FROM raw_event_times JOIN dim_date ON date = event_time::DATE GROUP BY ALL
), spans AS (
    SELECT table_name, min(date_key) AS first_key, greatest(max(date_key), 20241231) AS last_key
    FROM counted GROUP BY ALL
), days AS (
    SELECT table_name, date_key, day_name, coalesce(n, 0) AS row_count
    FROM spans JOIN dim_date ON date_key BETWEEN first_key AND last_key
    LEFT JOIN counted USING (table_name, date_key)
)
SELECT *, if(count(*) OVER weeks = 5, median(row_count) OVER weeks, NULL)::BIGINT AS usual_rows,
       CASE WHEN coalesce(usual_rows, 0) < 20 THEN NULL
            WHEN row_count = 0 THEN 'empty'
            WHEN row_count * 1.5 < usual_rows THEN 'low'
            WHEN row_count > usual_rows * 1.5 THEN 'high'
            ELSE 'usual' END AS verdict
FROM days
WINDOW weeks AS (
    PARTITION BY table_name, day_name ORDER BY date_key ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
