-- uses: payload_values
WITH items AS (
    SELECT read_seq, generate_subscripts(order_items, 1)::INT AS line_no, unnest(order_items) AS item
    FROM order_docs
)
SELECT source_table, row_id, line_no, field FROM payload_values WHERE value IS NULL AND field <> 'order_ts'
UNION SELECT 'user_docs', read_seq, 0, 'name' FROM user_docs WHERE name IS NULL
UNION SELECT 'user_docs', read_seq, 0, 'login' FROM user_docs WHERE login IS NULL
UNION SELECT 'restaurant_docs', read_seq, 0, 'name' FROM restaurant_docs WHERE name IS NULL
UNION SELECT 'order_docs', read_seq, 0, 'order_date' FROM order_docs WHERE order_date IS NULL
UNION SELECT 'order_docs', read_seq, 0, 'final_status' FROM order_docs WHERE final_status IS NULL
UNION SELECT 'order_docs', read_seq, 0, 'restaurant.id' FROM order_docs WHERE restaurant.id IS NULL
UNION SELECT 'order_docs', read_seq, 0, 'order_user.id' FROM order_docs WHERE order_user.id IS NULL
UNION SELECT 'order_docs', read_seq, 0, 'order_items' FROM order_docs WHERE order_items IS NULL
UNION SELECT 'order_docs', read_seq, line_no, 'id' FROM items WHERE item.id IS NULL
UNION SELECT 'order_docs', read_seq, line_no, 'name' FROM items WHERE item.name IS NULL
UNION SELECT 'order_docs', read_seq, line_no, 'price' FROM items WHERE item.price IS NULL
