SELECT time_bucket(INTERVAL 15 MINUTE, event_ts) AS window_start, event_type, count(*) AS events,
    count(*) FILTER (json_type(try_cast(event_value AS JSON)) IS DISTINCT FROM 'OBJECT')
        AS unreadable_events,
    max(id) AS last_id
FROM bonus_outbox
GROUP BY ALL
