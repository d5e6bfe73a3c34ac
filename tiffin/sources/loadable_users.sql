SELECT DISTINCT * FROM user_docs WHERE update_ts > '2022-01-01' AND length(_id) <= 255
