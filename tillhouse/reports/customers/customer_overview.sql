-- uses: unique_orders, returns_refunded
SELECT id AS customer_id,
       (SELECT count(*) FROM unique_orders WHERE customer_id = id) AS order_count,
       (SELECT coalesce(sum(net_amount), 0)::DOUBLE FROM unique_orders WHERE customer_id = id)
           AS spend,
       (SELECT max(order_date) FROM unique_orders WHERE customer_id = id) AS last_order,
       (SELECT coalesce(sum(refund_amount::DECIMAL(18, 2)), 0)::DOUBLE
        FROM unique_orders JOIN returns_refunded USING (order_id) WHERE customer_id = id)
           AS refunded,
       (SELECT count(DISTINCT session_id) FROM raw_web_sessions WHERE customer_id = id)
           AS session_count,
       (SELECT count(DISTINCT click_id) FROM raw_ad_clicks WHERE customer_id = id) AS click_count,
       (SELECT count(DISTINCT activity_id) FROM raw_cart_activity WHERE customer_id = id)
           AS cart_event_count,
       (SELECT count(DISTINCT review_id) FROM raw_reviews WHERE customer_id = id) AS review_count
FROM (SELECT DISTINCT customer_id AS id FROM raw_customers WHERE customer_id IS NOT NULL)
