-- Payment events with their order id. The payload is null unless it is one JSON object.
SELECT *,
    CASE WHEN json_type(payload -> 'order_id') = 'VARCHAR' THEN payload ->> 'order_id' END AS order_id
FROM (
    SELECT id, event_ts, event_value,
        CASE WHEN json_type(try_cast(event_value AS JSON)) = 'OBJECT'
            THEN try_cast(event_value AS JSON) END AS payload
    FROM bonus_outbox
    WHERE event_type = 'bonus_transaction'
)
