SELECT table_name[5:] AS table_name, column_name, ordinal_position AS column_position,
       if(data_type = 'VARCHAR', 'string', lower(data_type)) AS data_type
FROM information_schema.columns
WHERE starts_with(table_name, 'raw_')
