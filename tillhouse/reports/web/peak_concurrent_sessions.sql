-- uses: web_sessions_keyed
WITH spans AS (
    SELECT min(session_start) AS opened, max(session_end) AS closed
    FROM web_sessions_keyed
    WHERE session_id IS NOT NULL AND session_end > session_start
    GROUP BY session_id
), instants AS (
    SELECT opened AS instant FROM spans UNION SELECT opened::DATE::TIMESTAMP FROM spans
), loads AS (
    SELECT instant, count(*) AS open_sessions
    FROM instants JOIN spans ON opened <= instant AND instant < closed
    GROUP BY instant
)
SELECT instant::DATE AS session_day,
       (SELECT count(*) FROM spans WHERE opened::DATE = instant::DATE) AS sessions_started,
       open_sessions AS peak_open, instant AS peak_at
FROM loads
QUALIFY row_number() OVER (PARTITION BY instant::DATE ORDER BY open_sessions DESC, instant) = 1
