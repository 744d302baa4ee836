-- uses: dated_rows
WITH dated_tables AS (
    SELECT unnest(['order_items', 'orders', 'returns', 'customers', 'campaigns', 'ad_clicks',
                   'web_sessions', 'cart_activity']) AS table_name
)
SELECT dated_tables.table_name, count(dated_rows.table_name) AS row_count,
       row_count - count(row_day) AS without_time,
       count(row_day) - count(date_key) AS outside_calendar,
       count(DISTINCT row_day) - count(DISTINCT date_key) AS missing_days,
       min(row_day) AS first_day, max(row_day) AS last_day
FROM dated_tables LEFT JOIN dated_rows ON dated_rows.table_name = dated_tables.table_name
GROUP BY dated_tables.table_name
