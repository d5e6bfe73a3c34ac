-- The staged item of every courier and delivery.
-- uses: courier_items, delivery_items
SELECT source_table, coalesce(nullif(_id, ''), delivery_id) AS object_id,
    item AS object_value, fetched_at AS update_ts, read_seq, order_ts
FROM (
    SELECT 'courier_feed' AS source_table, * FROM courier_items
    UNION ALL BY NAME
    SELECT 'delivery_feed' AS source_table, * FROM delivery_items
)
WHERE object_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_table, object_id ORDER BY read_seq DESC) = 1
