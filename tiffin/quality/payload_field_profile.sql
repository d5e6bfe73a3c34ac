WITH RECURSIVE payloads AS (
    SELECT 'bonus_outbox' AS source_table, id AS row_id, event_ts AS seen_at, event_value AS text
    FROM bonus_outbox
    UNION SELECT 'courier_feed', * FROM courier_feed
    UNION SELECT 'delivery_feed', * FROM delivery_feed
), nodes AS (
    SELECT source_table, row_id, seen_at, NULL::VARCHAR AS path, try_cast(text AS JSON) AS node
    FROM payloads WHERE json_type(try_cast(text AS JSON)) = 'OBJECT'
    UNION ALL
    SELECT source_table, row_id, seen_at,
        if(json_type(node) = 'ARRAY', nodes.path || '[]', concat_ws('.', nodes.path, child.key)),
        coalesce(child.value, 'null')
    FROM nodes, json_each(node) AS child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT source_table, path,
    CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
        WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(node)) END AS json_type,
    count(*) AS value_count, count(DISTINCT row_id) AS payload_count,
    min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM nodes
WHERE path IS NOT NULL
GROUP BY ALL
