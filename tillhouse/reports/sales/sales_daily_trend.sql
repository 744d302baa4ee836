-- uses: exact_lines, dim_date
WITH days AS (
    SELECT date AS sales_day, coalesce(sum(net_amount), 0) AS net
    FROM dim_date LEFT JOIN exact_lines USING (date_key)
    WHERE date_key BETWEEN (SELECT min(date_key) FROM exact_lines)
                       AND (SELECT max(date_key) FROM exact_lines)
    GROUP BY date
)
SELECT sales_day, net::DOUBLE AS net_amount,
       (SELECT avg(net) FROM days e WHERE d.sales_day - e.sales_day BETWEEN 0 AND 6) AS mean_7_days,
       (SELECT sum(net)::DOUBLE FROM days e
        WHERE year(e.sales_day) = year(d.sales_day) AND e.sales_day <= d.sales_day) AS year_to_date,
       (SELECT net::DOUBLE FROM days e WHERE e.sales_day = d.sales_day - 364) AS last_year
FROM days d
