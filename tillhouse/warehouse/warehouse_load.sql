-- uses: warehouse_tables, load_candidates
SELECT table_name, count(*) FILTER (NOT rejected) AS loaded_rows,
       count(*) FILTER (rejected) AS rejected_rows
FROM warehouse_tables LEFT JOIN load_candidates USING (table_name)
GROUP BY table_name
