-- uses: distinct_clicks, campaigns_keyed
WITH judged AS (
    SELECT *, campaign_id IN (SELECT campaign_id FROM campaigns_keyed) AS known,
           EXISTS (
               FROM campaigns_keyed k
               WHERE k.campaign_id = c.campaign_id AND click_timestamp::DATE
                   BETWEEN campaign_start_date::DATE AND campaign_end_date::DATE) AS in_run
    FROM distinct_clicks c
)
SELECT date_trunc('month', click_timestamp)::DATE AS month_start, campaign_id, ad_platform,
       count(*) AS click_count, count(DISTINCT customer_id) AS customer_count,
       bool_or(known) AS known_campaign, count(*) FILTER (in_run) AS clicks_in_run
FROM judged
GROUP BY ALL
