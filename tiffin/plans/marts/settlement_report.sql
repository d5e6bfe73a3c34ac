-- uses: restaurant_days, dim_restaurants
SELECT restaurant_id, restaurant_name, restaurant_days.* EXCLUDE (restaurant_id)
FROM restaurant_days JOIN dim_restaurants USING (restaurant_id)
WHERE restaurant_reward_sum >= 0
