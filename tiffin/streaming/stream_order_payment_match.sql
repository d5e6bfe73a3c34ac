-- uses: payment_events
SELECT order_key, order_date, count(id) AS payments, min(event_ts) AS first_payment_ts
FROM (SELECT DISTINCT _id AS order_key, order_date FROM order_docs WHERE order_date IS NOT NULL)
    LEFT JOIN payment_events
        ON order_id = order_key AND event_ts BETWEEN order_date AND order_date + INTERVAL 1 HOUR
GROUP BY ALL
