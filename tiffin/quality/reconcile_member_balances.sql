-- uses: fact_product_sales
WITH numbers AS (
    SELECT id AS event_id, event_ts,
        trim(regexp_extract(COLUMNS('^number_(.+)')::VARCHAR, '^(-?\d.*|"-?\d+(\.\d+)?")$'), '"') AS "\1"
    FROM (
        SELECT *, try_cast(event_value AS JSON) -> 'member_id' AS number_member,
            try_cast(event_value AS JSON) -> 'balance' AS number_balance
        FROM bonus_outbox WHERE event_type = 'balance_changed'
    )
), stated AS (
    SELECT event_id, event_ts, try_cast(balance AS DECIMAL(14, 2)) AS stated_balance,
        CASE WHEN try_cast(member AS DECIMAL(38, 18)) % 1 = 0 THEN try_cast(member AS BIGINT) END AS member_id
    FROM numbers
), earned AS (
    SELECT user_id, event_ts AS paid_ts, bonus_grant - bonus_payment AS points
    FROM fact_product_sales JOIN dim_orders USING (order_key) JOIN bonus_outbox ON id = event_id
), balances AS (
    SELECT event_id, event_ts, member_id, order_user_id AS user_id, stated_balance,
        sum(if(order_user_id IS NULL, NULL, coalesce(points, 0)))::DECIMAL(24, 2) AS computed_balance
    FROM stated
    LEFT JOIN bonus_users ON id = member_id
    LEFT JOIN earned ON earned.user_id = order_user_id AND paid_ts <= event_ts
    GROUP BY ALL
)
SELECT *, (stated_balance - computed_balance)::DECIMAL(24, 2) AS difference,
    CASE
        WHEN member_id IS NULL OR stated_balance IS NULL THEN 'invalid'
        WHEN user_id IS NULL THEN 'unknown_member'
        WHEN difference <> 0 THEN 'differs'
        ELSE 'matches'
    END AS finding
FROM balances
