-- uses: current_order_versions
SELECT * EXCLUDE (update_ts, read_seq) FROM current_order_versions
