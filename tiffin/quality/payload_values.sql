-- Every declared field of every readable payload: its JSON text and whether it converts.
-- uses: payment_lines, courier_items, delivery_items
SELECT source_table, row_id, line_no, field, nullif((parent -> field)::VARCHAR, 'null') AS value, converts
FROM (
    SELECT 'bonus_outbox' AS source_table, id AS row_id, 0 AS line_no, payload AS parent,
        unnest(['order_id', 'product_payments']) AS field, true AS converts
    FROM payment_events WHERE payload IS NOT NULL
    UNION ALL
    SELECT 'bonus_outbox', id, line_no, element,
        unnest(['product_id', 'quantity', 'price', 'product_cost', 'bonus_payment', 'bonus_grant']),
        unnest([0, quantity, price, product_cost, bonus_payment, bonus_grant]) IS NOT NULL
    FROM payment_lines
    UNION ALL
    SELECT 'courier_feed', read_seq, 0, payload, unnest(['_id', 'name']), true
    FROM courier_items WHERE payload IS NOT NULL
    UNION ALL
    SELECT 'delivery_feed', read_seq, 0, payload,
        unnest(['delivery_id', 'order_id', 'courier_id', 'order_ts', 'delivery_ts', 'rate', 'sum', 'tip_sum']),
        unnest([0, 0, 0, day(order_ts), day(delivery_ts), rate, sum, tip_sum]) IS NOT NULL
    FROM delivery_items WHERE payload IS NOT NULL
)
