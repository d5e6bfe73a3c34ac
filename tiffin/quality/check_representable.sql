-- uses: payload_values, document_changes
SELECT source_table, row_id, line_no, field,
    CASE WHEN ends_with(field, '_ts') THEN 'bad_time'
        WHEN regexp_full_match(value, '-?\d.*|"-?\d+(\.\d+)?"') THEN 'overflow'
        ELSE 'bad_number' END AS problem
FROM payload_values WHERE value IS NOT NULL AND NOT converts
UNION SELECT source_table, read_seq, 0, '_id', 'long_id' FROM document_changes WHERE length(object_id) > 255
UNION SELECT 'bonus_outbox', id, 0, 'event_value', 'bad_json' FROM bonus_outbox WHERE NOT json_valid(event_value)
UNION SELECT 'courier_feed', read_seq, 0, 'item', 'bad_json' FROM courier_feed WHERE NOT json_valid(item)
UNION SELECT 'delivery_feed', read_seq, 0, 'item', 'bad_json' FROM delivery_feed WHERE NOT json_valid(item)
