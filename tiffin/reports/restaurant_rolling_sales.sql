-- uses: settlement_report
WITH calendar AS (
    SELECT restaurant_id,
        unnest(generate_series(min(settlement_date), max(settlement_date), INTERVAL 1 DAY))::DATE
            AS settlement_date
    FROM settlement_report GROUP BY restaurant_id
)
SELECT restaurant_id, settlement_date AS sales_date,
    coalesce(orders_total_sum, 0)::DECIMAL(24, 2) AS day_sum,
    (sum(day_sum) OVER (PARTITION BY restaurant_id ORDER BY sales_date ROWS 6 PRECEDING))
        ::DECIMAL(24, 2) AS week_sum,
    (sum(day_sum) OVER (PARTITION BY restaurant_id, date_trunc('month', sales_date) ORDER BY sales_date))
        ::DECIMAL(24, 2) AS month_to_date_sum
FROM calendar LEFT JOIN settlement_report USING (restaurant_id, settlement_date)
