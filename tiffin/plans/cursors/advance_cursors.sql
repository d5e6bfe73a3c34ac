-- uses: stored_cursors, document_changes
WITH ids AS (
    SELECT 'bonus_ranks' AS source_table, id FROM bonus_ranks
    UNION ALL SELECT 'bonus_users', id FROM bonus_users
    UNION ALL SELECT 'bonus_outbox', id FROM bonus_outbox
)
SELECT workflow_key, count(id) AS rows_read, coalesce(max(id), last_id) AS last_loaded_id,
    NULL::TIMESTAMP AS last_loaded_ts
FROM stored_cursors LEFT JOIN ids ON source_table = workflow_key AND id > last_id
WHERE starts_with(workflow_key, 'bonus_')
GROUP BY workflow_key, last_id
UNION ALL
SELECT workflow_key, count(update_ts), NULL, coalesce(max(update_ts), last_ts)
FROM stored_cursors LEFT JOIN document_changes ON source_table = workflow_key AND update_ts > last_ts
WHERE ends_with(workflow_key, '_docs')
GROUP BY workflow_key, last_ts
