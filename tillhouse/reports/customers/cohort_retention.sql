-- uses: unique_orders
WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month
    FROM unique_orders GROUP BY customer_id
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM cohorts
), monthly AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
           cohort_size, count(DISTINCT customer_id) AS active_customers, sum(net_amount) AS net
    FROM unique_orders JOIN sized USING (customer_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (net), active_customers / cohort_size AS retention, net::DOUBLE AS spend,
       (sum(net) OVER (PARTITION BY cohort_month ORDER BY months_since))::DOUBLE / cohort_size
           AS value_per_customer
FROM monthly
