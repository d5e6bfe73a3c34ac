-- uses: valid_order_versions, dim_restaurants, dim_users
SELECT *
FROM valid_order_versions
    SEMI JOIN dim_restaurants USING (restaurant_id)
    SEMI JOIN dim_users USING (user_id)
QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY update_ts DESC, read_seq DESC) = 1
