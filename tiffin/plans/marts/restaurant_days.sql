-- uses: closed_sales
SELECT restaurant_id, order_ts::DATE AS settlement_date, count(DISTINCT order_key) AS orders_count,
    sum(total_sum)::DECIMAL(14, 2) AS orders_total_sum,
    sum(bonus_payment)::DECIMAL(14, 2) AS orders_bonus_payment_sum,
    sum(bonus_grant)::DECIMAL(14, 2) AS orders_bonus_granted_sum,
    round(0.25 * orders_total_sum::DECIMAL(24, 2), 2)::DECIMAL(14, 2) AS order_processing_fee,
    round(0.75 * orders_total_sum::DECIMAL(24, 2) - orders_bonus_payment_sum, 2)::DECIMAL(14, 2)
        AS restaurant_reward_sum
FROM closed_sales
GROUP BY restaurant_id, settlement_date
