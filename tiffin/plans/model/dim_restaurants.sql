-- uses: loadable_restaurants
SELECT _id AS restaurant_id, name AS restaurant_name,
    update_ts AS active_from, TIMESTAMP '2099-12-31' AS active_to
FROM loadable_restaurants
WHERE name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC, read_seq DESC) = 1
