-- uses: assign_order_courier, fact_product_sales, fact_deliveries
SELECT order_key, dim_orders.order_status, order_ts, user_login, restaurant_name, courier_name,
    count(event_id) AS sales_lines, count(DISTINCT product_id) AS products,
    coalesce(sum(total_sum), 0)::DECIMAL(24, 2) AS sales_sum,
    coalesce(any_value(delivered), 0) AS deliveries
FROM dim_orders
    JOIN dim_users USING (user_id)
    JOIN dim_restaurants USING (restaurant_id)
    JOIN assign_order_courier USING (order_key)
    LEFT JOIN dim_couriers USING (courier_id)
    LEFT JOIN fact_product_sales USING (order_key)
    LEFT JOIN (SELECT order_key, count(*) AS delivered FROM fact_deliveries GROUP BY 1) USING (order_key)
GROUP BY ALL
