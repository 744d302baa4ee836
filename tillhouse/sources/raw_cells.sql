-- Every raw value as text. An empty table gives one row per column, with a null `content`.
-- uses: raw_columns, raw_rows
SELECT *, content ->> column_name AS cell FROM raw_columns LEFT JOIN raw_rows USING (table_name)
