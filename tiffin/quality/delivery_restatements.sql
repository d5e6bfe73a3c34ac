-- uses: delivery_items
SELECT delivery_id, count(DISTINCT read_seq) AS item_count,
    first(courier_id ORDER BY read_seq) AS first_courier_id,
    last(courier_id ORDER BY read_seq) AS last_courier_id,
    first(rate ORDER BY read_seq) AS first_rate, last(rate ORDER BY read_seq) AS last_rate,
    first(sum ORDER BY read_seq) AS first_sum, last(sum ORDER BY read_seq) AS last_sum,
    first(tip_sum ORDER BY read_seq) AS first_tip_sum, last(tip_sum ORDER BY read_seq) AS last_tip_sum
FROM delivery_items
WHERE delivery_id IS NOT NULL
GROUP BY delivery_id
HAVING first_courier_id IS DISTINCT FROM last_courier_id OR first_rate IS DISTINCT FROM last_rate
    OR first_sum IS DISTINCT FROM last_sum OR first_tip_sum IS DISTINCT FROM last_tip_sum
