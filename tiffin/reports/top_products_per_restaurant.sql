-- uses: closed_sales
SELECT restaurant_id, month_start,
    (row_number() OVER (PARTITION BY restaurant_id, month_start ORDER BY revenue DESC, product_id))::INT
        AS place,
    product_id, product_name, units, revenue
FROM (
    SELECT restaurant_id, date_trunc('month', order_ts)::DATE AS month_start, product_id,
        sum(count)::BIGINT AS units, sum(total_sum)::DECIMAL(24, 2) AS revenue
    FROM closed_sales GROUP BY ALL
) JOIN (SELECT product_id, product_name FROM dim_products) USING (product_id)
QUALIFY place <= 3
