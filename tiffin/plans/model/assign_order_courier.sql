-- uses: dim_orders, dim_couriers, delivery_items
WITH latest AS (
    SELECT * FROM delivery_items
    WHERE delivery_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY read_seq DESC) = 1
)
SELECT order_key, order_status, delivery_id, dim_couriers.courier_id
FROM dim_orders
    LEFT JOIN latest ON order_id = order_key
    LEFT JOIN dim_couriers ON dim_couriers.courier_id = latest.courier_id
