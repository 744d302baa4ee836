-- uses: web_sessions_keyed
WITH sessions AS (
    SELECT DISTINCT *,
           if(session_end >= session_start, epoch(session_end - session_start), NULL) AS seconds
    FROM web_sessions_keyed WHERE date_key IS NOT NULL
)
SELECT date_trunc('month', session_start)::DATE AS month_start, device_type, browser,
       count(*) AS session_count, count(DISTINCT customer_id) AS customer_count,
       count(seconds) AS timed_sessions, avg(seconds) AS mean_seconds,
       avg((seconds < 10)::INT) AS bounce_rate
FROM sessions
GROUP BY ALL
