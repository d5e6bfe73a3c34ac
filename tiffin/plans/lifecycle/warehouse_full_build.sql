-- uses: stage_bonus_system, staged_documents, stage_courier_system, model_and_mart_totals
WITH staging (source_table, table_name) AS (
    VALUES
        ('bonus_ranks', 'bonussystem_ranks'),
        ('bonus_users', 'bonussystem_users'),
        ('bonus_outbox', 'bonussystem_events'),
        ('user_docs', 'ordersystem_users'),
        ('restaurant_docs', 'ordersystem_restaurants'),
        ('order_docs', 'ordersystem_orders'),
        ('courier_feed', 'api_couriers'),
        ('delivery_feed', 'api_deliveries')
), staged AS (
    SELECT source_table FROM stage_bonus_system
    UNION ALL SELECT source_table FROM staged_documents
    UNION ALL SELECT source_table FROM stage_courier_system
)
SELECT * FROM model_and_mart_totals
UNION ALL
SELECT 'stg', table_name, count(staged.source_table), NULL
FROM staging LEFT JOIN staged USING (source_table)
GROUP BY table_name
