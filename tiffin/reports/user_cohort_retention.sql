-- uses: dim_orders
WITH closed AS (
    SELECT user_id, order_ts,
        date_trunc('month', min(order_ts) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM dim_orders WHERE order_status = 'CLOSED'
)
SELECT cohort_month, date_diff('month', cohort_month, order_ts)::INT AS months_since,
    count(DISTINCT user_id) AS active_users, count(*) AS orders, cohort_users,
    active_users / cohort_users AS retention
FROM closed
    JOIN (SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM closed GROUP BY 1)
    USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_users
