-- uses: distinct_clicks
WITH windowed AS (
    SELECT ad_platform,
           time_bucket(INTERVAL 15 MINUTE, click_timestamp) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM distinct_clicks
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, ad_platform,
       count(*) AS click_count
FROM windowed
GROUP BY ALL
