-- uses: stored_cursors, document_changes
SELECT source_table, read_seq, object_id, update_ts
FROM (SELECT DISTINCT * FROM document_changes) JOIN stored_cursors ON workflow_key = source_table
WHERE update_ts > last_ts
QUALIFY rank() OVER (PARTITION BY source_table ORDER BY update_ts) <= 10000
