-- The cursor of every workflow that the cursor jobs know, with its default filled in.
SELECT workflow_key,
    coalesce(try_cast(try_cast(workflow_settings AS JSON) ->> 'last_loaded_id' AS BIGINT), -1) AS last_id,
    coalesce(
        try_cast(try_cast(workflow_settings AS JSON) ->> 'last_loaded_ts' AS TIMESTAMP), '2022-01-01'
    ) AS last_ts
FROM (
    SELECT unnest([
        'bonus_ranks', 'bonus_users', 'bonus_outbox', 'sales_facts',
        'user_docs', 'restaurant_docs', 'order_docs'
    ]) AS workflow_key
) LEFT JOIN load_cursors USING (workflow_key)
