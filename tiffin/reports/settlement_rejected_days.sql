-- uses: restaurant_days
SELECT * EXCLUDE (orders_bonus_granted_sum, order_processing_fee)
FROM restaurant_days
WHERE restaurant_reward_sum < 0
