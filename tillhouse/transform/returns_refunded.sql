-- uses: exact_lines, dim_date
SELECT order_id, product_id, return_id, TRY_CAST(trim(r.return_date) AS TIMESTAMP) AS return_date,
       reason,
       if(NOT isnan(refund_amount), refund_amount, round(net_amount * 0.95, 2)) AS refund_amount,
       dim_date.date_key
FROM (SELECT DISTINCT * FROM raw_returns) AS r
LEFT JOIN exact_lines USING (order_id, product_id)
LEFT JOIN dim_date ON date = TRY_CAST(trim(r.return_date) AS TIMESTAMP)::DATE
WHERE return_id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL
