SELECT 'user_docs' AS source_table, read_seq, _id AS object_id, update_ts FROM user_docs
UNION ALL SELECT 'restaurant_docs', read_seq, _id, update_ts FROM restaurant_docs
UNION ALL SELECT 'order_docs', read_seq, _id, update_ts FROM order_docs
