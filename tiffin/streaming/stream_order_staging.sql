-- uses: loadable_orders
SELECT _id AS object_id, update_ts, read_seq, final_status, order_date,
    restaurant.id AS restaurant_id, order_user.id AS user_id
FROM loadable_orders
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC, read_seq DESC) = 1
