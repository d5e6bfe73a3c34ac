-- uses: staged_items
SELECT source_table, object_id, object_value, update_ts FROM staged_items
