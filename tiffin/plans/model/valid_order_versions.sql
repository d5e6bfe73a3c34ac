-- uses: loadable_orders
SELECT _id AS order_key, final_status AS order_status, restaurant.id AS restaurant_id,
    order_user.id AS user_id, date_trunc('second', order_date) AS order_ts, update_ts, read_seq
FROM loadable_orders
WHERE final_status IS NOT NULL AND restaurant.id IS NOT NULL AND order_user.id IS NOT NULL
    AND year(order_date) BETWEEN 2022 AND 2499
