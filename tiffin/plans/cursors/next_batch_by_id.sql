-- uses: stored_cursors
SELECT * FROM bonus_outbox
WHERE event_type = 'bonus_transaction'
    AND id > (SELECT last_id FROM stored_cursors WHERE workflow_key = 'sales_facts')
ORDER BY id LIMIT 1000
