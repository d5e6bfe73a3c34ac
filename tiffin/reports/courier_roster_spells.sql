-- uses: courier_items
WITH listed AS (
    SELECT DISTINCT _id, fetched_at::DATE AS day, dense_rank() OVER (ORDER BY fetched_at::DATE) AS day_no
    FROM courier_items
), spells AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY _id ORDER BY day) AS spell FROM listed WHERE _id <> ''
)
SELECT _id AS courier_id, min(day) AS first_day, max(day) AS last_day, count(*) AS fetch_days,
    max(day) = (SELECT max(day) FROM listed) AS ongoing
FROM spells
GROUP BY _id, spell
