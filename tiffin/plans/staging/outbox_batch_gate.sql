WITH batches AS (
    SELECT batch_no, min(id) AS first_id, max(id) AS last_id, count(*) AS events,
        count(*) FILTER (NOT json_valid(event_value)) AS bad_events
    FROM (SELECT *, (row_number() OVER (ORDER BY id) + 99) // 100 AS batch_no FROM bonus_outbox)
    GROUP BY batch_no
)
SELECT *,
    CASE WHEN bad_events > 0 THEN 'failed'
        WHEN sum(bad_events) OVER (ORDER BY batch_no) > 0 THEN 'blocked'
        ELSE 'committed' END AS status
FROM batches
