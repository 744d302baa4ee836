-- uses: distinct_clicks, promoted_products
SELECT DISTINCT click_id, activity_id, customer_id, campaign_id, product_id,
       click_timestamp AS clicked_at, make_timestamp(activity_time // 1000) AS added_at
FROM distinct_clicks
JOIN promoted_products USING (campaign_id)
JOIN raw_cart_activity USING (customer_id, product_id)
WHERE activity_id IS NOT NULL AND activity_type = 'add'
  AND added_at BETWEEN clicked_at AND clicked_at + INTERVAL 1 HOUR
