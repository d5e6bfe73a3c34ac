-- uses: loadable_users
WITH RECURSIVE logins AS (
    SELECT DISTINCT _id,
        translate(trim(login, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS login
    FROM loadable_users
), reachable AS (
    SELECT _id AS user_id, _id AS other FROM logins
    UNION
    SELECT user_id, far._id
    FROM reachable
        JOIN logins AS near ON near._id = other
        JOIN logins AS far ON far.login = near.login AND near.login <> ''
)
SELECT user_id, min(other) AS group_id, count(DISTINCT other) AS group_size
FROM reachable
GROUP BY user_id
