-- The totals over only those source rows that staging holds.
WITH staged AS ({staged_documents}),
    items AS ({staged_items}),
    user_docs AS (FROM main.user_docs SEMI JOIN (FROM staged WHERE source_table = 'user_docs') USING (read_seq)),
    restaurant_docs AS (
        FROM main.restaurant_docs SEMI JOIN (FROM staged WHERE source_table = 'restaurant_docs') USING (read_seq)
    ),
    order_docs AS (FROM main.order_docs SEMI JOIN (FROM staged WHERE source_table = 'order_docs') USING (read_seq)),
    courier_feed AS (
        FROM main.courier_feed SEMI JOIN (FROM items WHERE source_table = 'courier_feed') USING (read_seq)
    ),
    delivery_feed AS (
        FROM main.delivery_feed SEMI JOIN (FROM items WHERE source_table = 'delivery_feed') USING (read_seq)
    ),
    bonus_outbox AS (FROM main.bonus_outbox WHERE id > -1 AND json_valid(event_value))
SELECT * FROM ({model_and_mart_totals})
