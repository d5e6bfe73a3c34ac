-- uses: dim_timestamps, settlement_report, courier_ledger
SELECT layer, table_name, row_count, control_sum::DECIMAL(24, 2) AS control_sum
FROM (
    SELECT 'dds', 'dm_users', count(*), NULL FROM dim_users
    UNION ALL SELECT 'dds', 'dm_restaurants', count(*), NULL FROM dim_restaurants
    UNION ALL SELECT 'dds', 'dm_products', count(*), NULL FROM dim_products
    UNION ALL SELECT 'dds', 'dm_timestamps', count(*), NULL FROM dim_timestamps
    UNION ALL SELECT 'dds', 'dm_couriers', count(*), NULL FROM dim_couriers
    UNION ALL SELECT 'dds', 'dm_orders', count(*), NULL FROM dim_orders
    UNION ALL SELECT 'dds', 'fct_product_sales', count(*), coalesce(sum(total_sum), 0)
        FROM fact_product_sales
    UNION ALL SELECT 'dds', 'fct_deliveries', count(*), coalesce(sum(sum), 0) FROM fact_deliveries
    UNION ALL SELECT 'cdm', 'dm_settlement_report', count(*), coalesce(sum(restaurant_reward_sum), 0)
        FROM settlement_report
    UNION ALL SELECT 'cdm', 'dm_courier_ledger', count(*), coalesce(sum(courier_reward_sum), 0)
        FROM courier_ledger
) AS totals (layer, table_name, row_count, control_sum)
