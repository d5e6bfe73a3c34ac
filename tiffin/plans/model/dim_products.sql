-- uses: ordered_items, dim_restaurants
SELECT item.id AS product_id, restaurant_id, item.name AS product_name, item.price AS product_price,
    update_ts AS active_from, TIMESTAMP '2099-12-31' AS active_to
FROM ordered_items SEMI JOIN dim_restaurants USING (restaurant_id)
WHERE item.id IS NOT NULL AND item.name IS NOT NULL AND item.price IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY item.id ORDER BY update_ts DESC, read_seq DESC, line_no DESC
) = 1
