-- uses: completed_deliveries
SELECT carrier, date_trunc('month', shipment_date)::DATE AS month_start, count(*) AS delivered,
       sum(is_delayed_delivery)::BIGINT AS delayed, delayed / delivered AS delayed_rate,
       avg(shipping_duration) AS mean_days,
       list(shipping_duration ORDER BY shipping_duration)[(9 * count(*) + 9) // 10] AS p90_days
FROM completed_deliveries
GROUP BY 1, 2
