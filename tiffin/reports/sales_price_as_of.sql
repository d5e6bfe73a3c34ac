-- uses: fact_product_sales, product_price_history
SELECT event_id, line_no, line.product_id, order_ts, price, product_price AS list_price,
    ((price - list_price)::DECIMAL(24, 2) * count)::DECIMAL(24, 2) AS difference
FROM (SELECT * FROM fact_product_sales JOIN dim_orders USING (order_key)) AS line
    ASOF LEFT JOIN product_price_history AS period
        ON line.product_id = period.product_id AND order_ts >= active_from
WHERE price IS DISTINCT FROM product_price
