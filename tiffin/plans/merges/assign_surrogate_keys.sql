SELECT _id AS order_key, row_number() OVER (ORDER BY load_no, read_seq) AS id, load_no
FROM (
    SELECT _id, read_seq, if(update_ts < '2024-02-01', 1, 2) AS load_no
    FROM order_docs
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY load_no, read_seq) = 1
)
