-- The settlement as it stood before March 2024.
WITH order_docs AS (SELECT * FROM main.order_docs WHERE update_ts < '2024-03-01'),
    bonus_outbox AS (SELECT * FROM main.bonus_outbox WHERE event_ts < '2024-03-01')
SELECT * FROM ({settlement_report})
