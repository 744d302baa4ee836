SELECT campaign_id, min(product_id) AS product_id FROM raw_campaigns GROUP BY campaign_id
