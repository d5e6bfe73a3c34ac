-- The staged version of every document, without its JSON text, whose spelling is free.
-- uses: loadable_users, loadable_restaurants, loadable_orders
SELECT source_table, _id AS object_id, update_ts, read_seq
FROM (
    SELECT 'user_docs' AS source_table, _id, update_ts, read_seq FROM loadable_users
    UNION ALL SELECT 'restaurant_docs', _id, update_ts, read_seq FROM loadable_restaurants
    UNION ALL SELECT 'order_docs', _id, update_ts, read_seq FROM loadable_orders
)
QUALIFY row_number() OVER (PARTITION BY source_table, _id ORDER BY update_ts DESC, read_seq DESC) = 1
