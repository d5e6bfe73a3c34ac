-- Every item of every loadable order version.
-- uses: loadable_orders
SELECT read_seq, update_ts, order_date, restaurant.id AS restaurant_id,
    unnest(order_items) AS item, generate_subscripts(order_items, 1) AS line_no
FROM loadable_orders
