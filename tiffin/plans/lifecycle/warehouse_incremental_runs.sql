(WITH cut AS (SELECT TIMESTAMP '2024-01-01') SELECT 1 AS cycle, * FROM ({totals_at_cut}))
UNION ALL
(WITH cut AS (SELECT TIMESTAMP '2024-03-01') SELECT 2, * FROM ({totals_at_cut}))
UNION ALL
(WITH cut AS (SELECT TIMESTAMP 'infinity') SELECT 3, * FROM ({totals_at_cut}))
