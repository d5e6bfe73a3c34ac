-- uses: payment_lines
SELECT id AS event_id, line_no, order_id AS order_key, product_id, product_cost AS total_sum,
    if(event_ts < '2024-03-01', 1, 2) AS load_no
FROM payment_lines
