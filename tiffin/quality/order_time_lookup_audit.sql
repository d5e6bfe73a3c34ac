-- uses: current_order_versions, dim_timestamps
SELECT order_ts::DATE AS order_day, count(*) AS orders,
    count(*) FILTER (ts IS NULL) AS lost_orders,
    count(*) FILTER (date <> order_ts::DATE) AS moved_orders,
    count(*) FILTER (date = order_ts::DATE) AS kept_orders
FROM current_order_versions LEFT JOIN dim_timestamps ON ts = date_trunc('second', update_ts)
GROUP BY order_day
