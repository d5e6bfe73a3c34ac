-- uses: delivery_items
WITH couriers AS (
    SELECT order_id AS _id, courier_id FROM delivery_items
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY read_seq DESC) = 1
), latest AS (
    SELECT *, min(update_ts) OVER (PARTITION BY _id) < '2024-02-01' AS in_target
    FROM order_docs
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC, read_seq DESC) = 1
)
SELECT _id AS order_key, final_status AS order_status, restaurant.id AS restaurant_id,
    order_user.id AS user_id, order_date, if(in_target, couriers.courier_id, NULL) AS courier_id,
    CASE WHEN NOT in_target THEN 'inserted'
        WHEN update_ts >= '2024-02-01' THEN 'matched'
        ELSE 'untouched' END AS action
FROM latest LEFT JOIN couriers USING (_id)
