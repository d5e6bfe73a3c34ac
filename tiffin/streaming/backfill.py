"""Streaming backfills that process all available landing data and return the target table.

Rerunning a backfill on the same warehouse resumes from its checkpoint, whether it was interrupted
or new files have arrived. Each micro-batch reads about `batch_bytes` of files. Callers may pass
`streams`, keyed by source name, to override the landing zone streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.plans.marts.refresh import LEDGER, SETTLEMENTS
from tiffin.plans.model.jobs import SALES_COLUMNS
from tiffin.plans.model.loads import DELIVERIES, SALES
from tiffin.plans.model.views import StoredModel
from tiffin.sources.landing import LandingZone
from tiffin.streaming import matching, tables
from tiffin.streaming.model import stream_fact
from tiffin.streaming.runner import BATCH_BYTES, StreamRunner, Streams, read_file_stream
from tiffin.warehouse.store import Warehouse
from tiffin.warehouse.tables import TableSpec


class Backfill:
    """Streams tables directly from the landing zone into a warehouse."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        warehouse_dir: str | None,
        batch_bytes: int,
        streams: Streams | None,
    ):
        self.landing = LandingZone(spark, source_dir)
        self.warehouse = Warehouse(spark, warehouse_dir)
        self.runner = StreamRunner(self.warehouse)
        self._batch_bytes = batch_bytes
        self._given = streams or {}

    def stream(self, source: str) -> DataFrame:
        """Return the streaming DataFrame for a source."""
        if source in self._given:
            return self._given[source]
        return read_file_stream(
            self.landing.spark, source, self.landing.path(source), self._batch_bytes
        )

    def streams(self, *sources: str) -> Streams:
        """Return streaming DataFrames keyed by source name."""
        return {source: self.stream(source) for source in sources}

    def result(self, spec: TableSpec) -> DataFrame:
        """Return a table's current records."""
        return self.warehouse.table(spec).records()


def stream_order_staging(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    streams: Streams | None = None,
) -> DataFrame:
    """Stream the order changes into a table of every order's current version."""
    backfill = Backfill(spark, source_dir, warehouse_dir, batch_bytes, streams)
    tables.stream_current_orders(backfill.runner, backfill.stream("order_docs"))
    return backfill.result(tables.CURRENT_ORDERS)


def stream_first_deliveries(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    streams: Streams | None = None,
) -> DataFrame:
    """Stream and deduplicate overlapping fetches, keeping each delivery's first valid record."""
    backfill = Backfill(spark, source_dir, warehouse_dir, batch_bytes, streams)
    tables.keep_first_deliveries(backfill.runner, backfill.stream("delivery_feed"))
    return backfill.result(tables.FIRST_DELIVERIES)


def stream_outbox_windows(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    streams: Streams | None = None,
) -> DataFrame:
    """Stream outbox event counts, malformed counts and max id per type and 15-minute window."""
    backfill = Backfill(spark, source_dir, warehouse_dir, batch_bytes, streams)
    tables.monitor_outbox(backfill.runner, backfill.stream("bonus_outbox"))
    return backfill.result(tables.OUTBOX_SLOTS)


def stream_order_payment_match(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    streams: Streams | None = None,
) -> DataFrame:
    """Stream orders and payments into a table that shows which orders were paid within an hour."""
    backfill = Backfill(spark, source_dir, warehouse_dir, batch_bytes, streams)
    matching.match_payments(
        backfill.runner, backfill.streams("order_docs", "bonus_outbox")
    )
    return backfill.result(matching.PAYMENT_MATCHES)


def stream_sales_facts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    streams: Streams | None = None,
) -> DataFrame:
    """Stream the outbox into the sales fact table, appending each line item exactly once."""
    backfill = Backfill(spark, source_dir, warehouse_dir, batch_bytes, streams)
    stream_fact(
        backfill.runner, SALES, backfill.streams("bonus_outbox"), backfill.landing
    )
    return StoredModel(backfill.warehouse).sales.select(*SALES_COLUMNS)


def stream_settlement_report(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    streams: Streams | None = None,
) -> DataFrame:
    """Stream order changes and payments into the settlement report, retracting cancelled orders."""
    backfill = Backfill(spark, source_dir, warehouse_dir, batch_bytes, streams)
    streams = backfill.streams("order_docs", "bonus_outbox")
    stream_fact(backfill.runner, SALES, streams, backfill.landing, [SETTLEMENTS])
    return backfill.result(SETTLEMENTS.spec)


def stream_courier_ledger(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    streams: Streams | None = None,
) -> DataFrame:
    """Stream deliveries into the courier ledger, recomputing the month and tier for late data."""
    backfill = Backfill(spark, source_dir, warehouse_dir, batch_bytes, streams)
    streams = backfill.streams("delivery_feed")
    stream_fact(backfill.runner, DELIVERIES, streams, backfill.landing, [LEDGER])
    return backfill.result(LEDGER.spec)
