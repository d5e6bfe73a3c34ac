-- uses: delivery_items
SELECT object_id, read_seq, item AS object_value,
    CASE WHEN staged THEN 'kept'
        WHEN bool_or(staged) OVER (PARTITION BY object_id) THEN 'replaced'
        ELSE 'inserted' END AS action
FROM (
    SELECT *, coalesce(nullif(_id, ''), delivery_id) AS object_id, fetched_at < '2024-03-01' AS staged
    FROM delivery_items
)
WHERE object_id IS NOT NULL AND (staged OR order_ts >= '2024-02-23')
QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY staged, read_seq DESC) = 1
