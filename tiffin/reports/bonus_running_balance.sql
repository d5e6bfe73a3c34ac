-- uses: fact_product_sales
SELECT *,
    (sum(granted - spent) OVER (PARTITION BY user_id ORDER BY event_ts, event_id))::DECIMAL(24, 2) AS balance
FROM (
    SELECT event_id, user_id, event_ts,
        sum(bonus_grant)::DECIMAL(24, 2) AS granted, sum(bonus_payment)::DECIMAL(24, 2) AS spent
    FROM fact_product_sales JOIN dim_orders USING (order_key) JOIN bonus_outbox ON id = event_id
    GROUP BY ALL
)
