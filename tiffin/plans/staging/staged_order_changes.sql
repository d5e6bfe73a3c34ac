-- uses: loadable_orders
SELECT _id AS object_id, update_ts, read_seq, final_status,
    if(min(update_ts) OVER (PARTITION BY _id) < '2024-02-01', 'updated', 'inserted') AS action
FROM loadable_orders
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC, read_seq DESC) = 1
    AND update_ts >= '2024-02-01'
