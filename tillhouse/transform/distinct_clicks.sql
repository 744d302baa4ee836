SELECT DISTINCT *, make_timestamp(click_time // 1000) AS click_timestamp
FROM raw_ad_clicks
WHERE COLUMNS(*) IS NOT NULL
