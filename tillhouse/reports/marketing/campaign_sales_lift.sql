-- uses: campaigns_keyed, exact_lines
WITH runs AS (
    SELECT campaign_id, product_id, campaign_start_date::DATE AS first_day,
           (campaign_end_date::DATE - first_day + 1)::INT AS run_days
    FROM campaigns_keyed
    WHERE product_id IS NOT NULL AND run_days > 0
    QUALIFY row_number() OVER (
        PARTITION BY campaign_id ORDER BY first_day, run_days, product_id) = 1
), sold AS (
    SELECT *, floor((order_date::DATE - first_day) / run_days) AS period
    FROM runs LEFT JOIN exact_lines USING (product_id)
)
SELECT campaign_id, product_id, run_days,
       coalesce(sum(quantity) FILTER (period = 0), 0)::BIGINT AS units_during,
       coalesce(sum(net_amount) FILTER (period = 0), 0)::DOUBLE AS net_during,
       coalesce(sum(quantity) FILTER (period = -1), 0)::BIGINT AS units_before,
       coalesce(sum(net_amount) FILTER (period = -1), 0)::DOUBLE AS net_before,
       if(units_before > 0, units_during / units_before, NULL) AS lift
FROM sold
GROUP BY campaign_id, product_id, run_days
