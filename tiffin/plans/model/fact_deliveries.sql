-- uses: valid_delivery_items, dim_orders, dim_couriers
SELECT * EXCLUDE (read_seq)
FROM valid_delivery_items
    SEMI JOIN dim_orders USING (order_key)
    SEMI JOIN dim_couriers USING (courier_id)
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY read_seq) = 1
