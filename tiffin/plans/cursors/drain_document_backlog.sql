-- uses: document_changes
WITH RECURSIVE reached AS (
    SELECT DISTINCT source_table, update_ts,
        count(*) OVER (PARTITION BY source_table ORDER BY update_ts) AS so_far,
        count(*) OVER (PARTITION BY source_table) AS total
    FROM (SELECT DISTINCT * FROM document_changes WHERE update_ts > '2022-01-01')
), runs AS (
    SELECT DISTINCT source_table, 0::BIGINT AS run_no, 0::BIGINT AS rows_taken,
        NULL::TIMESTAMP AS cursor_ts, 0::BIGINT AS taken
    FROM reached
    UNION ALL
    SELECT source_table, run_no + 1, min(so_far) - taken, min(update_ts), min(so_far)
    FROM runs JOIN reached USING (source_table)
    WHERE taken < total AND so_far >= least(taken + 10000, total)
    GROUP BY source_table, run_no, taken
)
SELECT * EXCLUDE (taken) FROM runs WHERE run_no > 0
