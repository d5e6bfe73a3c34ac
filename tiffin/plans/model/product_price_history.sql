-- uses: ordered_items
WITH prices AS (
    SELECT item.id AS product_id, date_trunc('second', order_date) AS active_from,
        item.price AS product_price
    FROM ordered_items
    WHERE item.id IS NOT NULL AND item.price IS NOT NULL AND year(order_date) BETWEEN 2022 AND 2499
    QUALIFY row_number() OVER (
        PARTITION BY product_id, active_from ORDER BY update_ts DESC, read_seq DESC, line_no DESC
    ) = 1
), starts AS (
    SELECT * FROM prices
    QUALIFY product_price IS DISTINCT FROM
        lag(product_price) OVER (PARTITION BY product_id ORDER BY active_from)
)
SELECT product_id, active_from,
    lead(active_from, 1, TIMESTAMP '2099-12-31')
        OVER (PARTITION BY product_id ORDER BY active_from) AS active_to,
    product_price
FROM starts
