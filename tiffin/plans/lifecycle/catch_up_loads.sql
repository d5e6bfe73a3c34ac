WITH backlog (source_table, position, staging, model) AS (
    SELECT 'bonus_ranks', id, 'bonussystem_ranks', NULL FROM bonus_ranks WHERE id >= 0
    UNION SELECT 'bonus_users', id, 'bonussystem_users', NULL FROM bonus_users WHERE id >= 0
    UNION SELECT 'bonus_outbox', id, 'bonussystem_events', 'fct_product_sales' FROM bonus_outbox WHERE id >= 0
    UNION SELECT 'user_docs', read_seq, 'ordersystem_users', 'dm_users' FROM user_docs WHERE update_ts > '2022-01-01'
    UNION SELECT 'restaurant_docs', read_seq, 'ordersystem_restaurants', 'dm_restaurants'
        FROM restaurant_docs WHERE update_ts > '2022-01-01'
    UNION SELECT 'order_docs', read_seq, 'ordersystem_orders', 'dm_orders' FROM order_docs WHERE update_ts > '2022-01-01'
    UNION SELECT 'courier_feed', read_seq, 'api_couriers', 'dm_couriers' FROM courier_feed
    UNION SELECT 'delivery_feed', read_seq, 'api_deliveries', 'fct_deliveries' FROM delivery_feed
), batches AS (
    SELECT run_no::INT AS run_no, source_table, staging, model,
        count(*) AS rows_taken, max(position) AS last_position
    FROM (
        SELECT *, (row_number() OVER (own ORDER BY position) - 1) // ((count(*) OVER own + 2) // 3) + 1 AS run_no
        FROM backlog
        WINDOW own AS (PARTITION BY source_table)
    )
    GROUP BY ALL
), sizes AS (
    (WITH reached AS (FROM batches WHERE run_no <= 1) SELECT 1 AS run_no, * FROM ({totals_at_positions}))
    UNION ALL (WITH reached AS (FROM batches WHERE run_no <= 2) SELECT 2, * FROM ({totals_at_positions}))
    UNION ALL (WITH reached AS (FROM batches) SELECT 3, * FROM ({totals_at_positions}))
)
SELECT batches.run_no, source_table, rows_taken, last_position,
    staged.row_count AS staged_rows, modelled.row_count AS model_rows
FROM batches
JOIN sizes AS staged ON staged.run_no = batches.run_no AND staged.table_name = staging
LEFT JOIN sizes AS modelled ON modelled.run_no = batches.run_no AND modelled.table_name = model
