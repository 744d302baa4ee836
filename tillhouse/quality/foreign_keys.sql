SELECT unnest(tables) AS child_table, child_column
FROM (VALUES
    ('customer_id', ['orders', 'web_sessions', 'ad_clicks', 'cart_activity']),
    ('product_id', ['order_items', 'campaigns', 'ad_clicks', 'returns', 'reviews', 'inventory',
                    'cart_activity']),
    ('order_id', ['order_items', 'returns', 'shipments']),
    ('campaign_id', ['ad_clicks']),
    ('warehouse_id', ['inventory']),
    ('date_key', ['customers', 'orders', 'order_items', 'web_sessions', 'campaigns', 'ad_clicks',
                  'returns', 'cart_activity'])
) AS declared(child_column, tables)
