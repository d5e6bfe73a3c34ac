-- Every element of every payment's list, with its fields converted.
-- uses: payment_events
WITH elements AS (
    SELECT id, event_ts, order_id,
        unnest(lines) AS element, generate_subscripts(lines, 1)::INT AS line_no
    FROM (SELECT *, json_extract(payload, '$.product_payments[*]') AS lines FROM payment_events)
), fields AS (
    SELECT *,
        element -> 'quantity' AS raw_quantity,
        element -> 'price' AS raw_price,
        element -> 'product_cost' AS raw_product_cost,
        element -> 'bonus_payment' AS raw_bonus_payment,
        element -> 'bonus_grant' AS raw_bonus_grant
    FROM elements
), numbers AS (
    SELECT id, event_ts, order_id, line_no, element,
        trim(regexp_extract(COLUMNS('^raw_(.+)')::VARCHAR, '^(-?\d.*|"-?\d+(\.\d+)?")$'), '"') AS "\1"
    FROM fields
)
SELECT id, event_ts, order_id, line_no, element,
    CASE WHEN json_type(element -> 'product_id') = 'VARCHAR'
        THEN element ->> 'product_id' END AS product_id,
    try_cast(trunc(try_cast(quantity AS DECIMAL(38, 20))) AS INT) AS quantity,
    try_cast(COLUMNS('^(price|product_cost|bonus_.+)$') AS DECIMAL(14, 2)) AS "\1"
FROM numbers
