-- uses: stored_cursors
SELECT * FROM bonus_outbox
WHERE id > (SELECT last_id FROM stored_cursors WHERE workflow_key = 'bonus_outbox')
