-- uses: loadable_users
WITH sides AS (
    SELECT _id, name, login, update_ts >= '2024-02-01' AS in_batch
    FROM loadable_users
    WHERE name IS NOT NULL AND login IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _id, in_batch ORDER BY update_ts DESC, read_seq DESC) = 1
)
SELECT _id AS user_id, arg_max(name, in_batch::INT) AS user_name,
    arg_max(login, in_batch::INT) AS user_login,
    CASE WHEN bool_and(in_batch) THEN 'inserted'
        WHEN NOT bool_or(in_batch) THEN 'untouched'
        WHEN count(DISTINCT (name, login)) > 1 THEN 'updated'
        ELSE 'unchanged' END AS action
FROM sides
GROUP BY _id
