-- One row per row offered to a warehouse table: whether it is rejected, and its control amount.
-- uses: dim_date, order_items_enriched, orders_enriched, products_clean, returns_refunded
-- uses: customers_profiled, campaigns_keyed, ad_clicks_attributed, inventory_clean
-- uses: shipments_delay, reviews_clean, web_sessions_keyed, cart_activity_keyed
WITH products AS (
    SELECT product_id, length(name) > 255 OR length(category) > 100 OR length(brand) > 100 AS long
    FROM products_clean
), offered(table_name, long, amount) AS (
    SELECT 'dw.fact_orders', length(order_status) > 50, net_amount FROM orders_enriched
    UNION ALL SELECT 'dw.fact_order_items', false, net_amount FROM order_items_enriched
    UNION ALL SELECT 'dw.fact_returns', length(reason) > 255, refund_amount FROM returns_refunded
    UNION ALL SELECT 'dw.dim_date', false, NULL FROM dim_date
    UNION ALL SELECT 'dw.dim_customers',
        length(gender) > 10 OR greatest(length(name), length(email), length(location)) > 255, NULL
        FROM customers_profiled
    UNION ALL SELECT 'dw.dim_products', long, NULL FROM products
    UNION ALL SELECT 'dw.dim_campaigns', false, NULL FROM campaigns_keyed
    UNION ALL SELECT 'dw.dim_shipments', false, NULL FROM shipments_delay
    UNION ALL SELECT 'dw.dim_reviews', length(sentiment) > 255, NULL FROM reviews_clean
    UNION ALL SELECT 'dw.fact_web_sessions', greatest(length(device_type), length(browser)) > 255,
        NULL FROM web_sessions_keyed
    UNION ALL SELECT 'dw.fact_cart_activity', length(activity_type) > 20, NULL
        FROM cart_activity_keyed
    UNION ALL SELECT 'staging.temp_fact_ad_clicks', length(ad_platform) > 255, NULL
        FROM ad_clicks_attributed
    UNION ALL SELECT 'staging.inventory', length(warehouse) > 255, NULL FROM inventory_clean
    UNION ALL SELECT 'dw.fact_ad_clicks', false, NULL
        FROM ad_clicks_attributed WHERE length(ad_platform) <= 255
    UNION ALL SELECT 'dw.dim_warehouse', false, NULL
        FROM inventory_clean WHERE length(warehouse) <= 255 GROUP BY warehouse
    UNION ALL SELECT 'dw.fact_inventory', false, NULL
        FROM inventory_clean JOIN products USING (product_id)
        WHERE length(warehouse) <= 255 AND NOT long
)
SELECT table_name, long IS TRUE AS rejected, amount::DECIMAL(18, 2) AS amount FROM offered
