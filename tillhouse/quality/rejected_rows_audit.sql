-- uses: order_items_enriched, orders_enriched, products_clean, returns_refunded
-- uses: customers_profiled, campaigns_keyed, distinct_clicks, shipments_delay
WITH counts(table_name, rows_in, complete, kept) AS (
    SELECT 'order_items', count(*), count(*), (SELECT count(*) FROM order_items_enriched)
    FROM raw_order_items
    UNION ALL SELECT 'orders', count(*),
        count(order_status || order_id || customer_id || TRY_CAST(trim(order_date) AS TIMESTAMP)),
        (SELECT count(*) FROM orders_enriched) FROM raw_orders
    UNION ALL SELECT 'products', count(*),
        count(name || product_id || category || brand || created_at)
            FILTER (NOT isnan(price) AND NOT isnan(rating)),
        (SELECT count(*) FROM products_clean) FROM raw_products
    UNION ALL SELECT 'customers', count(*), count(customer_id),
        (SELECT count(*) FROM customers_profiled) FROM raw_customers
    UNION ALL SELECT 'returns', count(*), count(return_id & order_id & product_id),
        (SELECT count(*) FROM returns_refunded) FROM raw_returns
    UNION ALL SELECT 'shipments', count(*), count(shipment_id & order_id),
        (SELECT count(*) FROM shipments_delay) FROM raw_shipments
    UNION ALL SELECT 'ad_clicks', count(*),
        count(ad_platform || click_id || customer_id || campaign_id || click_time),
        (SELECT count(*) FROM distinct_clicks) FROM raw_ad_clicks
    UNION ALL SELECT 'campaigns', count(*), count(campaign_id),
        (SELECT count(*) FROM campaigns_keyed) FROM raw_campaigns
)
SELECT table_name, rows_in, rows_in - complete AS missing_value, complete - kept AS repeated, kept
FROM counts
