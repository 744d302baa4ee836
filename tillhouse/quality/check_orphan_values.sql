-- uses: foreign_key_values
SELECT child_table, child_column, value, count(*) AS row_count
FROM foreign_key_values
WHERE is_orphan
GROUP BY ALL
