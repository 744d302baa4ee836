SELECT unnest([
    'dw.dim_date', 'dw.dim_customers', 'dw.dim_products', 'dw.dim_campaigns', 'dw.dim_shipments',
    'dw.dim_reviews', 'dw.dim_warehouse', 'dw.fact_orders', 'dw.fact_order_items',
    'dw.fact_returns', 'dw.fact_web_sessions', 'dw.fact_cart_activity', 'dw.fact_ad_clicks',
    'dw.fact_inventory', 'staging.temp_fact_ad_clicks', 'staging.inventory'
]) AS table_name
