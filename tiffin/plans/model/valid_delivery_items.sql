-- uses: delivery_items
SELECT delivery_id, read_seq, order_id AS order_key, courier_id, delivery_ts, rate, sum, tip_sum
FROM delivery_items
WHERE rate BETWEEN 1 AND 5
    AND COLUMNS(['delivery_id', 'order_id', 'courier_id', 'delivery_ts', 'sum', 'tip_sum']) IS NOT NULL
