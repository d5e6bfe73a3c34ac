-- Counts, at the start of every order, the orders that are under way.
-- uses: fact_deliveries
WITH spans AS (
    SELECT order_key, restaurant_id, order_ts, max(delivery_ts) AS end_ts
    FROM dim_orders JOIN fact_deliveries USING (order_key)
    GROUP BY ALL
    HAVING end_ts > order_ts
), loads AS (
    SELECT own.restaurant_id, own.order_ts, count(*) AS under_way
    FROM spans AS own JOIN spans AS other
        ON own.restaurant_id = other.restaurant_id
        AND other.order_ts <= own.order_ts AND own.order_ts < other.end_ts
    GROUP BY own.order_key, own.restaurant_id, own.order_ts
)
SELECT restaurant_id, count(*) AS orders, max(under_way) AS peak_orders,
    first(order_ts ORDER BY under_way DESC, order_ts) AS peak_ts
FROM loads
GROUP BY restaurant_id
