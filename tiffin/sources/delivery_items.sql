-- Every row of the delivery feed with its fields converted.
WITH fields AS (
    SELECT *,
        CASE WHEN json_type(try_cast(item AS JSON)) = 'OBJECT' THEN try_cast(item AS JSON) END AS payload,
        payload -> '_id' AS text__id,
        payload -> 'delivery_id' AS text_delivery_id,
        payload -> 'order_id' AS text_order_id,
        payload -> 'courier_id' AS text_courier_id,
        payload -> 'order_ts' AS time_order_ts,
        payload -> 'delivery_ts' AS time_delivery_ts,
        payload -> 'rate' AS number_rate,
        payload -> 'sum' AS number_sum,
        payload -> 'tip_sum' AS number_tip_sum
    FROM delivery_feed
), texts AS (
    SELECT read_seq, fetched_at, item, payload,
        (nullif(regexp_extract(COLUMNS('^text_(.+)')::VARCHAR, '^".*"$'), '') ->> '$') AS "\1",
        regexp_extract(
            COLUMNS('^time_(.+)')::VARCHAR,
            '^"(\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)"$', 1
        ) AS "\1",
        trim(regexp_extract(COLUMNS('^number_(.+)')::VARCHAR, '^(-?\d.*|"-?\d+(\.\d+)?")$'), '"') AS "\1"
    FROM fields
)
SELECT * REPLACE (
    try_cast(order_ts AS TIMESTAMP) AS order_ts,
    try_cast(delivery_ts AS TIMESTAMP) AS delivery_ts,
    try_cast(trunc(try_cast(rate AS DECIMAL(38, 20))) AS INT) AS rate,
    try_cast(sum AS DECIMAL(14, 2)) AS sum,
    try_cast(tip_sum AS DECIMAL(14, 2)) AS tip_sum
)
FROM texts
