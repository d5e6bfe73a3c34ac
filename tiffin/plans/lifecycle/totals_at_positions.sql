-- The totals over each source up to its `last_position` in the table `reached`.
WITH bonus_ranks AS (FROM main.bonus_ranks SEMI JOIN reached ON source_table = 'bonus_ranks' AND id <= last_position),
    bonus_users AS (FROM main.bonus_users SEMI JOIN reached ON source_table = 'bonus_users' AND id <= last_position),
    bonus_outbox AS (
        FROM main.bonus_outbox SEMI JOIN reached ON source_table = 'bonus_outbox' AND id BETWEEN 0 AND last_position
    ),
    user_docs AS (FROM main.user_docs SEMI JOIN reached ON source_table = 'user_docs' AND read_seq <= last_position),
    restaurant_docs AS (
        FROM main.restaurant_docs SEMI JOIN reached ON source_table = 'restaurant_docs' AND read_seq <= last_position
    ),
    order_docs AS (FROM main.order_docs SEMI JOIN reached ON source_table = 'order_docs' AND read_seq <= last_position),
    courier_feed AS (
        FROM main.courier_feed SEMI JOIN reached ON source_table = 'courier_feed' AND read_seq <= last_position
    ),
    delivery_feed AS (
        FROM main.delivery_feed SEMI JOIN reached ON source_table = 'delivery_feed' AND read_seq <= last_position
    )
SELECT table_name, row_count FROM ({warehouse_full_build})
