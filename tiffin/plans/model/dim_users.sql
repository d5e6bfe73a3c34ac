-- uses: loadable_users
SELECT _id AS user_id, name AS user_name, login AS user_login
FROM loadable_users
WHERE name IS NOT NULL AND login IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC, read_seq DESC) = 1
