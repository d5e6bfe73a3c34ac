"""Streaming queries that maintain standalone tables: orders, deliveries and outbox activity."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from tiffin.functions.payloads import MONEY, TIME, is_json_object
from tiffin.plans.model.loads import DELIVERIES
from tiffin.session import materialize
from tiffin.sources.landing import FEED_WATERMARKS, filter_loadable_documents
from tiffin.streaming.runner import StreamRunner
from tiffin.warehouse.loader import LoadSpec, apply_batch
from tiffin.warehouse.tables import TableSpec

CURRENT_ORDERS = TableSpec(
    "live",
    "current_orders",
    {
        "object_id": "string",
        "update_ts": TIME,
        "read_seq": "bigint",
        "final_status": "string",
        "order_date": TIME,
        "restaurant_id": "string",
        "user_id": "string",
    },
    key=("object_id",),
    id_order=("update_ts",),
)
FIRST_DELIVERIES = TableSpec(
    "live",
    "first_deliveries",
    {
        "delivery_id": "string",
        "read_seq": "bigint",
        "order_key": "string",
        "courier_id": "string",
        "delivery_ts": TIME,
        "rate": "int",
        "sum": MONEY,
        "tip_sum": MONEY,
    },
    key=("delivery_id",),
)
OUTBOX_SLOTS = TableSpec(
    "live",
    "outbox_slots",
    {
        "window_start": TIME,
        "event_type": "string",
        "events": "bigint",
        "unreadable_events": "bigint",
        "last_id": "bigint",
    },
    key=("window_start", "event_type"),
    surrogate_id=False,
    partition_by="year(window_start)",
)


def stream_current_orders(runner: StreamRunner, order_docs: DataFrame) -> None:
    """Upsert the latest version of each order, even when versions arrive out of order."""
    versions = filter_loadable_documents(order_docs).selectExpr(
        "_id AS object_id",
        "update_ts",
        "read_seq",
        "final_status",
        "order_date",
        "restaurant.id AS restaurant_id",
        "order_user.id AS user_id",
    )
    orders_table = runner.warehouse.table(CURRENT_ORDERS)
    upsert = partial(orders_table.upsert, sequence=("update_ts", "read_seq"))
    runner.run(orders_table.spec.name, versions, upsert)


def keep_first_deliveries(runner: StreamRunner, delivery_feed: DataFrame) -> None:
    """Keep the first valid record for each delivery and quarantine invalid records."""
    load = LoadSpec(
        FIRST_DELIVERIES.name,
        DELIVERIES.source,
        FEED_WATERMARKS,
        DELIVERIES.handler,
        FIRST_DELIVERIES,
        DELIVERIES.rule,
    )
    runner.run(
        load.workflow, delivery_feed, partial(apply_batch, runner.warehouse, load)
    )


def monitor_outbox(
    runner: StreamRunner, outbox: DataFrame, window_duration: str = "15 minutes"
) -> None:
    """Count events and malformed payloads per event-time window and event type.

    Windows never expire, so state grows with the time range covered but not with event volume.
    A few state partitions are therefore enough on any cluster.
    """
    windowed_counts = (
        outbox.groupBy(window("event_ts", window_duration), "event_type")
        .agg(
            count("*").alias("events"),
            count_if(~is_json_object(col("event_value"))).alias("unreadable_events"),
            F.max("id").alias("last_id"),
        )
        .withColumn("window_start", col("window.start"))
        .select(*OUTBOX_SLOTS.columns)
    )
    table = runner.warehouse.table(OUTBOX_SLOTS)

    def write_batch(updated_windows: DataFrame) -> None:
        # Reading a stateful batch updates the state store, which should happen only once.
        table.upsert(materialize(updated_windows))

    runner.run(table.spec.name, windowed_counts, write_batch, state_partitions=8)
