-- uses: payment_lines, delivery_items
SELECT DISTINCT source_table, row_id, line_no, field, value::DECIMAL(19, 5) AS bad_value
FROM (
    SELECT 'bonus_ranks' AS source_table, id AS row_id, 0 AS line_no, field, value
    FROM bonus_ranks UNPIVOT (value FOR field IN (bonus_percent, min_payment_threshold))
    WHERE value < 0
    UNION ALL
    SELECT 'order_docs', read_seq, 0, 'order_date', year(order_date)
    FROM order_docs WHERE year(order_date) NOT BETWEEN 2022 AND 2499
    UNION ALL
    SELECT 'bonus_outbox', id, line_no, field, value
    FROM payment_lines
        UNPIVOT (value FOR field IN (quantity, price, product_cost, bonus_payment, bonus_grant))
    WHERE value < 0
    UNION ALL
    SELECT 'delivery_feed', read_seq, 0, 'rate', rate FROM delivery_items WHERE rate NOT BETWEEN 1 AND 5
)
