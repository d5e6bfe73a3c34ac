SELECT layer, table_name,
    if(table_name = 'bonussystem_ranks', (SELECT count(*) FROM bonus_ranks), 0) AS row_count
FROM (
    SELECT 'stg' AS layer, unnest([
        'bonussystem_ranks', 'bonussystem_users', 'bonussystem_events',
        'ordersystem_users', 'ordersystem_restaurants', 'ordersystem_orders',
        'api_couriers', 'api_deliveries', 'srv_wf_settings'
    ]) AS table_name
    UNION ALL
    SELECT 'dds', unnest([
        'dm_users', 'dm_restaurants', 'dm_products', 'dm_timestamps', 'dm_couriers', 'dm_orders',
        'fct_product_sales', 'fct_deliveries'
    ])
    UNION ALL
    SELECT 'cdm', unnest(['dm_settlement_report', 'dm_courier_ledger'])
)
