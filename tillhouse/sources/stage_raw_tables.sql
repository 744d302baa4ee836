-- uses: raw_columns, raw_rows
SELECT table_name, column_count, count(content) AS row_count,
       count(DISTINCT content) AS distinct_rows
FROM (SELECT table_name, count(*)::INT AS column_count FROM raw_columns GROUP BY table_name)
LEFT JOIN raw_rows USING (table_name)
GROUP BY ALL
