-- uses: fact_deliveries
WITH marked AS (
    SELECT *, coalesce(
        delivery_ts > lag(delivery_ts) OVER (PARTITION BY courier_id ORDER BY delivery_ts) + INTERVAL 2 HOUR,
        true
    ) AS starts
    FROM fact_deliveries
), numbered AS (
    SELECT *, count_if(starts) OVER (PARTITION BY courier_id ORDER BY delivery_ts) AS shift FROM marked
)
SELECT courier_id, min(delivery_ts) AS shift_start, max(delivery_ts) AS shift_end, count(*) AS deliveries,
    sum(sum)::DECIMAL(24, 2) AS orders_total_sum, sum(tip_sum)::DECIMAL(24, 2) AS tips_sum
FROM numbered
GROUP BY courier_id, shift
