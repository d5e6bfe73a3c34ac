-- Each courier's months under both pay scales.
-- uses: fact_deliveries, dim_orders, dim_couriers
WITH tiers (scale, from_rating, to_rating, share, minimum) AS (
    VALUES
        ('monthly', 0, 4, 0.05, 100),
        ('monthly', 4, 4.5, 0.07, 150),
        ('monthly', 4.5, 4.8, 0.08, 175),
        ('monthly', 4.8, 6, 0.10, 200),
        ('per_delivery', 0, 4, 0.05, 100),
        ('per_delivery', 4, 4.5, 0.07, 150),
        ('per_delivery', 4.5, 4.9, 0.08, 175),
        ('per_delivery', 4.9, 6, 0.10, 200)
), rated AS (
    SELECT courier_id, year(order_ts)::INT AS settlement_year, month(order_ts)::INT AS settlement_month,
        sum::DECIMAL(24, 2) AS cost, tip_sum,
        count(*) OVER own_month AS n, sum(rate) OVER own_month AS stars
    FROM fact_deliveries JOIN dim_orders USING (order_key)
    WINDOW own_month AS (PARTITION BY courier_id, date_trunc('month', order_ts))
), months AS (
    SELECT scale, share, courier_id, settlement_year, settlement_month, n, stars,
        sum(cost) AS costs, sum(tip_sum) AS tips,
        if(scale = 'monthly',
            greatest(sum(cost * share), sum(minimum::DECIMAL(24, 4))),
            sum(greatest(cost * share, minimum))) AS earned
    FROM rated JOIN tiers ON stars >= from_rating * n AND stars < to_rating * n
    GROUP BY scale, share, courier_id, settlement_year, settlement_month, n, stars
)
SELECT scale, share, courier_id, courier_name, settlement_year, settlement_month, n AS orders_count,
    costs::DECIMAL(14, 2) AS orders_total_sum,
    (((200 * stars + n) // (2 * n))::INT * 0.01)::DECIMAL(3, 2) AS rate_avg,
    round(0.25 * costs, 2)::DECIMAL(14, 2) AS order_processing_fee,
    round(earned, 2)::DECIMAL(14, 2) AS courier_order_sum,
    tips::DECIMAL(14, 2) AS courier_tips_sum,
    round(earned + 0.95 * tips, 2)::DECIMAL(14, 2) AS courier_reward_sum
FROM months JOIN dim_couriers USING (courier_id)
