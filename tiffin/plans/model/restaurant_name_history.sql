-- uses: loadable_restaurants
WITH names AS (
    SELECT _id, update_ts, arg_max(name, read_seq) AS name
    FROM loadable_restaurants WHERE name IS NOT NULL GROUP BY _id, update_ts
), starts AS (
    SELECT * FROM names
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY _id ORDER BY update_ts)
)
SELECT _id AS restaurant_id, (row_number() OVER life)::INT AS version_no, name AS restaurant_name,
    update_ts AS active_from, coalesce(lead(update_ts) OVER life, '2099-12-31') AS active_to,
    lead(update_ts) OVER life IS NULL AS is_current
FROM starts
WINDOW life AS (PARTITION BY _id ORDER BY update_ts)
