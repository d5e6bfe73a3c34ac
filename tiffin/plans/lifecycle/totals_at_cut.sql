-- The totals over the sources as they stood at the instant in the table `cut`.
WITH user_docs AS (SELECT * FROM main.user_docs WHERE update_ts < (FROM cut)),
    restaurant_docs AS (SELECT * FROM main.restaurant_docs WHERE update_ts < (FROM cut)),
    order_docs AS (SELECT * FROM main.order_docs WHERE update_ts < (FROM cut)),
    courier_feed AS (SELECT * FROM main.courier_feed WHERE fetched_at < (FROM cut)),
    delivery_feed AS (SELECT * FROM main.delivery_feed WHERE fetched_at < (FROM cut)),
    bonus_outbox AS (
        SELECT * FROM main.bonus_outbox
        WHERE id <= (SELECT max(id) FROM main.bonus_outbox WHERE event_ts < (FROM cut))
    )
SELECT * EXCLUDE (layer) FROM ({model_and_mart_totals})
