-- uses: payment_lines, dim_orders, dim_products
SELECT id AS event_id, line_no, order_id AS order_key, product_id, quantity AS count, price,
    product_cost AS total_sum, bonus_payment, bonus_grant
FROM payment_lines
WHERE quantity >= 0 AND price >= 0 AND product_cost >= 0 AND bonus_payment >= 0 AND bonus_grant >= 0
    AND order_id IN (SELECT order_key FROM dim_orders)
    AND product_id IN (SELECT product_id FROM dim_products)
