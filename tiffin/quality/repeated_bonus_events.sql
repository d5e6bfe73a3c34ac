-- uses: payment_lines
SELECT id AS event_id, min(id) OVER (PARTITION BY event_value) AS first_event_id, order_id AS order_key,
    coalesce(cost, 0)::DECIMAL(24, 2) AS repeated_sum
FROM payment_events
    LEFT JOIN (SELECT id, sum(product_cost) AS cost FROM payment_lines GROUP BY id) USING (id)
WHERE order_id IS NOT NULL
QUALIFY id > first_event_id
