-- The ledger as it stood before the fetch of 3 February 2024.
WITH delivery_feed AS (SELECT * FROM main.delivery_feed WHERE fetched_at < '2024-02-03')
SELECT * FROM ({courier_ledger})
