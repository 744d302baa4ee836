-- Every order with each click of its customer in the week before it.
-- uses: unique_orders, distinct_clicks
SELECT order_id, net_amount, click_id, campaign_id, ad_platform, click_timestamp
FROM unique_orders JOIN distinct_clicks USING (customer_id)
WHERE click_timestamp BETWEEN order_date - INTERVAL 168 HOUR AND order_date
