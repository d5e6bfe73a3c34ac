SELECT DISTINCT * FROM (
    SELECT 'order_lines' AS workflow_key, read_seq, generate_subscripts(order_items, 1)::INT AS line_no,
        _id AS order_key, unnest(order_items).id AS value
    FROM order_docs
    UNION ALL
    SELECT 'order_notes', read_seq, 0, _id, note FROM order_docs
)
WHERE value IS NOT NULL
