-- uses: loadable_orders
SELECT DISTINCT date_trunc('second', order_date) AS ts,
    year(ts)::SMALLINT AS year, month(ts)::SMALLINT AS month, day(ts)::SMALLINT AS day,
    ts::DATE AS date, strftime(ts, '%H:%M:%S') AS time
FROM loadable_orders
WHERE year(order_date) BETWEEN 2022 AND 2499
