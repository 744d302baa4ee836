-- uses: distinct_clicks
WITH loads AS (
    SELECT *, count(*) OVER (
        PARTITION BY customer_id, campaign_id ORDER BY click_timestamp
        RANGE BETWEEN INTERVAL 60 SECOND PRECEDING AND CURRENT ROW) AS clicks_in_minute
    FROM distinct_clicks
)
SELECT customer_id, campaign_id, count(*) AS click_count,
       count(*) FILTER (clicks_in_minute >= 5) AS burst_clicks, max(clicks_in_minute) AS peak_load,
       min(click_timestamp) FILTER (clicks_in_minute >= 5) AS first_burst_at
FROM loads
GROUP BY ALL
HAVING peak_load >= 5
