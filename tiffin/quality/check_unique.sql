-- uses: document_changes, courier_items, delivery_items
SELECT source_table, key_id, key_ts, count(*) AS row_count, count(DISTINCT row_id) AS distinct_rows
FROM (
    SELECT source_table, object_id AS key_id, update_ts AS key_ts, read_seq AS row_id FROM document_changes
    UNION ALL SELECT 'bonus_users', order_user_id, NULL, id FROM bonus_users
    UNION ALL SELECT 'courier_feed', _id, fetched_at, read_seq FROM courier_items
    UNION ALL SELECT 'delivery_feed', delivery_id, NULL, read_seq FROM delivery_items
)
WHERE key_id IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
