-- uses: valid_delivery_items
SELECT * FROM valid_delivery_items
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY read_seq) = 1
