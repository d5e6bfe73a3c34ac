-- uses: valid_order_versions, loadable_users, loadable_restaurants
WITH users AS (
    SELECT _id AS user_id, if(min(update_ts) < '2024-02-01', 1, 2) AS user_run
    FROM loadable_users WHERE name IS NOT NULL AND login IS NOT NULL GROUP BY _id
), restaurants AS (
    SELECT _id AS restaurant_id, if(min(update_ts) < '2024-02-01', 1, 2) AS restaurant_run
    FROM loadable_restaurants WHERE name IS NOT NULL GROUP BY _id
), versions AS (
    SELECT *, if(update_ts < '2024-02-01', 1, 2) AS first_run,
        coalesce(user_run > first_run, true) AS lacks_user,
        coalesce(restaurant_run > first_run, true) AS lacks_restaurant
    FROM valid_order_versions LEFT JOIN users USING (user_id) LEFT JOIN restaurants USING (restaurant_id)
)
SELECT read_seq, order_key, first_run,
    CASE WHEN NOT lacks_user THEN 'restaurant' WHEN NOT lacks_restaurant THEN 'user'
        ELSE 'both' END AS waited_for,
    user_run IS NOT NULL AND restaurant_run IS NOT NULL AS resolved
FROM versions
WHERE lacks_user OR lacks_restaurant
