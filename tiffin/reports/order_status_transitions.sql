-- uses: loadable_orders
WITH stays AS (
    SELECT * FROM loadable_orders
    WHERE final_status IS NOT NULL
    QUALIFY final_status IS DISTINCT FROM
        lag(final_status) OVER (PARTITION BY _id ORDER BY update_ts, read_seq)
), steps AS (
    SELECT _id, final_status AS from_status, lead(final_status) OVER life AS to_status,
        (epoch_us(lead(update_ts) OVER life) - epoch_us(update_ts)) // 1000000 AS seconds
    FROM stays
    WINDOW life AS (PARTITION BY _id ORDER BY update_ts, read_seq)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT _id) AS orders,
    sum(seconds)::BIGINT AS total_seconds, max(seconds) AS max_seconds
FROM steps
WHERE to_status IS NOT NULL
GROUP BY ALL
