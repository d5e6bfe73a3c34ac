SELECT _id AS restaurant_id,
    count(DISTINCT read_seq) FILTER (update_ts >= '2024-02-01') AS batch_rows,
    min(update_ts) < '2024-02-01' AS in_target,
    batch_rows = 1 AND NOT in_target AS inserted
FROM restaurant_docs
GROUP BY _id
HAVING batch_rows > 0
