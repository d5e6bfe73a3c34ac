-- uses: fact_product_sales, fact_deliveries
WITH paid AS (
    SELECT order_key, sum(total_sum)::DECIMAL(24, 2) AS sales_sum FROM fact_product_sales GROUP BY 1
), delivered AS (
    SELECT order_key, sum(sum)::DECIMAL(24, 2) AS delivery_sum, count(*) AS n FROM fact_deliveries GROUP BY 1
)
SELECT order_key, restaurant_id,
    CASE WHEN sales_sum IS NULL THEN if(n IS NULL, 'neither', 'no_sales')
        WHEN n IS NULL THEN 'no_delivery'
        WHEN n > 1 THEN 'several_deliveries'
        WHEN sales_sum <> delivery_sum THEN 'amounts_differ' END AS finding,
    sales_sum, delivery_sum, coalesce(n, 0) AS deliveries
FROM dim_orders LEFT JOIN paid USING (order_key) LEFT JOIN delivered USING (order_key)
WHERE order_status = 'CLOSED' AND finding IS NOT NULL
