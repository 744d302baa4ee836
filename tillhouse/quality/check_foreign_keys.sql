-- uses: foreign_keys, foreign_key_values
SELECT child_table, child_column, count(is_orphan) AS child_rows,
       count(is_orphan) - count(value) AS null_rows, count(*) FILTER (is_orphan) AS orphan_rows,
       count(DISTINCT value) FILTER (is_orphan) AS orphan_values
FROM foreign_keys LEFT JOIN foreign_key_values USING (child_table, child_column)
GROUP BY ALL
