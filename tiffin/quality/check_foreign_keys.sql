-- uses: payment_lines, delivery_items, dim_orders, dim_products, dim_couriers
WITH children (reference, dimension, row_id, missing_id) AS (
    SELECT 'member_user', 'users', id, order_user_id FROM bonus_users
    UNION SELECT 'order_user', 'users', read_seq, order_user.id FROM order_docs
    UNION SELECT 'order_restaurant', 'restaurants', read_seq, restaurant.id FROM order_docs
    UNION SELECT 'sale_order', 'orders', id, order_id FROM payment_events
    UNION SELECT 'sale_product', 'products', id, product_id FROM payment_lines
    UNION SELECT 'delivery_order', 'orders', read_seq, order_id FROM delivery_items
    UNION SELECT 'delivery_courier', 'couriers', read_seq, courier_id FROM delivery_items
), parents (dimension, missing_id) AS (
    SELECT 'users', user_id FROM dim_users
    UNION ALL SELECT 'restaurants', restaurant_id FROM dim_restaurants
    UNION ALL SELECT 'orders', order_key FROM dim_orders
    UNION ALL SELECT 'products', product_id FROM dim_products
    UNION ALL SELECT 'couriers', courier_id FROM dim_couriers
)
SELECT reference, missing_id, count(*) AS child_rows, min(row_id) AS first_row_id
FROM children ANTI JOIN parents USING (dimension, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
