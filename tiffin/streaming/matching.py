"""Match the order stream with the payment stream, regardless of arrival order.

Spark's stream-stream outer join requires watermarks, which drop late rows and delay unmatched
ones. Instead, both sides are stored, and each micro-batch rematches the affected orders.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, when

from tiffin.functions.payloads import TIME
from tiffin.functions.times import epoch_hour
from tiffin.operators.conform import union_all
from tiffin.operators.keys import join_dimension
from tiffin.session import run_in_parallel, materialize
from tiffin.sources.landing import Sources, parse_payments
from tiffin.streaming.runner import StreamRunner, Streams
from tiffin.warehouse.store import Warehouse
from tiffin.warehouse.tables import TableSpec

ORDER_PAYMENTS = TableSpec(
    "live",
    "order_payments",
    {"event_id": "bigint", "order_key": "string", "event_ts": TIME},
    key=("event_id",),
    surrogate_id=False,
    partition_by="year(event_ts) * 100 + month(event_ts)",
)
PAYMENT_MATCHES = TableSpec(
    "live",
    "payment_matches",
    {
        "order_key": "string",
        "order_date": TIME,
        "payments": "bigint",
        "first_payment_ts": TIME,
    },
    key=("order_key", "order_date"),
    id_order=("order_date",),
)


def match_payments_within_hour(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each order's payment count and first payment time in the hour after `order_date`.

    That interval spans the rest of the order's hourly bucket and the start of the next one.
    Each payment is also emitted shifted back one hour, so both parts are running aggregates
    partitioned by order key and hour. This avoids a range join between orders and payments.
    """
    payment_counts = payments.groupBy("order_key", "event_ts").agg(
        count("*").alias("events")
    )
    stack_expr = (
        "stack(2, event_ts, 'own', event_ts - INTERVAL 1 HOUR, 'next') AS (at, hour_of)"
    )
    timeline = union_all(
        [
            orders.selectExpr("*", "order_date AS at"),
            payment_counts.selectExpr("*", stack_expr),
        ]
    ).withColumn("hour", epoch_hour(col("at")))

    hourly_window = Window.partitionBy("order_key", "hour")
    counts, first_payment_times = [], []
    for bucket, window in (
        ("own", hourly_window.orderBy(desc("at"))),
        ("next", hourly_window.orderBy("at")),
    ):
        in_bucket = col("hour_of") == bucket
        counts.append(F.sum(when(in_bucket, col("events")).otherwise(0)).over(window))
        first_payment_times.append(F.min(when(in_bucket, col("event_ts"))).over(window))
    return timeline.select(
        "order_key",
        "order_date",
        (counts[0] + counts[1]).alias("payments"),
        coalesce(*first_payment_times).alias("first_payment_ts"),
    ).filter("order_date IS NOT NULL")


def _match_batch(warehouse: Warehouse, batch: Sources) -> None:
    payments_table = warehouse.table(ORDER_PAYMENTS)
    matches_table = warehouse.table(PAYMENT_MATCHES)
    new_orders = (
        batch["order_docs"].selectExpr("_id AS order_key", "order_date").distinct()
    )
    new_payments = parse_payments(batch["bonus_outbox"]).selectExpr(
        "id AS event_id", "order_id AS order_key", "event_ts"
    )
    new_orders, new_payments = run_in_parallel(
        warehouse.spark,
        [partial(materialize, df.dropna()) for df in (new_orders, new_payments)],
    )
    payments_table.insert_absent(new_payments, unique_batch=True)

    batch_keys = new_orders.select("order_key").union(new_payments.select("order_key"))
    existing_matches, payments = (
        join_dimension(
            table.candidates(batch_keys),
            batch_keys.distinct(),
            "order_key",
            "left_semi",
        )
        for table in (matches_table, payments_table)
    )
    orders = new_orders.union(existing_matches.select(*new_orders.columns)).distinct()
    matches_table.upsert(materialize(match_payments_within_hour(orders, payments)))


def match_payments(runner: StreamRunner, streams: Streams) -> None:
    """Update order payment matches from the `order_docs` and `bonus_outbox` streams."""
    runner.run_together(
        PAYMENT_MATCHES.name, streams, partial(_match_batch, runner.warehouse)
    )
