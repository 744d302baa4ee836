-- uses: raw_cells
SELECT 'raw_' || table_name AS table_name, column_name, column_position, data_type,
       count(content) AS row_count, count(content) - count(cell) AS null_count,
       if(data_type = 'string', max(length(cell)), NULL)::INT AS max_length,
       if(data_type = 'string', count(TRY_CAST(trim(cell) AS TIMESTAMP)), NULL) AS time_values
FROM raw_cells
GROUP BY 1, 2, 3, 4
