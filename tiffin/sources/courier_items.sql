-- Every row of the courier feed with its fields.
SELECT *,
    CASE WHEN json_type(payload -> '_id') = 'VARCHAR' THEN payload ->> '_id' END AS _id,
    CASE WHEN json_type(payload -> 'name') = 'VARCHAR' THEN payload ->> 'name' END AS name,
    CASE WHEN json_type(payload -> 'delivery_id') = 'VARCHAR'
        THEN payload ->> 'delivery_id' END AS delivery_id
FROM (
    SELECT *,
        CASE WHEN json_type(try_cast(item AS JSON)) = 'OBJECT' THEN try_cast(item AS JSON) END AS payload
    FROM courier_feed
)
