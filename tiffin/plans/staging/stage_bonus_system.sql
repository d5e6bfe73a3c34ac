SELECT 'bonus_ranks' AS source_table, * FROM bonus_ranks
WHERE id > -1 AND bonus_percent >= 0 AND min_payment_threshold >= 0
UNION ALL BY NAME
SELECT 'bonus_users' AS source_table, * FROM bonus_users WHERE id > -1
UNION ALL BY NAME
SELECT 'bonus_outbox' AS source_table, * FROM bonus_outbox WHERE id > -1 AND json_valid(event_value)
