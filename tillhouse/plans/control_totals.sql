-- uses: warehouse_tables, load_candidates
SELECT table_name, count(rejected) AS row_count,
       CASE WHEN table_name IN ('dw.fact_orders', 'dw.fact_order_items', 'dw.fact_returns')
            THEN coalesce(sum(amount), 0)::DOUBLE END AS amount
FROM warehouse_tables
LEFT JOIN (SELECT * FROM load_candidates WHERE NOT rejected) USING (table_name)
WHERE table_name LIKE 'dw.%'
GROUP BY table_name
