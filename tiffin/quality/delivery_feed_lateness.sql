-- uses: delivery_items
SELECT lag_days, count(*) AS deliveries,
    sum(count(*)) OVER (ORDER BY lag_days) / sum(count(*)) OVER () AS covered_share,
    lag_days > 7 AS beyond_lookback
FROM (
    SELECT (fetched_at::DATE - order_ts::DATE)::INT AS lag_days
    FROM delivery_items
    WHERE delivery_id IS NOT NULL AND order_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY read_seq) = 1
)
GROUP BY lag_days
