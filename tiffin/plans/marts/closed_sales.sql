-- uses: fact_product_sales, dim_orders
SELECT * FROM fact_product_sales JOIN dim_orders USING (order_key) WHERE order_status = 'CLOSED'
