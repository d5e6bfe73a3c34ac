-- uses: courier_items
SELECT _id AS courier_id, arg_max(name, read_seq) AS courier_name
FROM courier_items
WHERE _id <> '' AND name IS NOT NULL
GROUP BY _id
