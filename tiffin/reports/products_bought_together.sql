-- uses: closed_sales
WITH contents AS (
    SELECT order_key, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT order_key, product_id FROM closed_sales)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both,
    a.baskets AS orders_a, b.baskets AS orders_b,
    count(*) * (SELECT count(DISTINCT order_key) FROM contents) / (a.baskets * b.baskets) AS lift
FROM contents AS a JOIN contents AS b ON a.order_key = b.order_key AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING orders_both >= 3
