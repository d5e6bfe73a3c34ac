-- uses: settlement_report
SELECT ['restaurant_month', 'restaurant', 'month', 'total'][1 + grouping(restaurant_id, month_start)] AS level,
    restaurant_id, month_start, count(*) AS settled_days, sum(orders_count)::BIGINT AS orders_count,
    sum(orders_total_sum)::DECIMAL(24, 2) AS orders_total_sum,
    sum(order_processing_fee)::DECIMAL(24, 2) AS order_processing_fee,
    sum(restaurant_reward_sum)::DECIMAL(24, 2) AS restaurant_reward_sum
FROM (SELECT *, date_trunc('month', settlement_date)::DATE AS month_start FROM settlement_report)
GROUP BY CUBE (restaurant_id, month_start)
HAVING count(*) > 0
