"""Incrementally ingest data from the live source systems into the landing zone.

Run ingestion before a load cycle, not during one. Progress is saved only after the rows are
written, and already ingested rows are skipped, so an interrupted run is safe to retry.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tiffin.functions.canonical import document_json
from tiffin.functions.times import lookback_start, timestamp
from tiffin.operators.batches import IdWatermark, next_batch
from tiffin.operators.conform import conform
from tiffin.operators.keys import prefilter_by_keys, number_rows
from tiffin.session import run_in_parallel, materialize, materialize_with_metrics
from tiffin.sources.documents import read_export
from tiffin.sources.landing import (
    FEED_TABLES,
    LOOKBACK_DAYS,
    SCHEMAS,
    SOURCE_FIELD_NAMES,
    WHOLE_DOCUMENT,
    LandingZone,
    declared_columns,
    filter_since_launch,
)
from tiffin.sources.relational import DatabaseTable, extract_rows
from tiffin.sources.rest import HttpPageFetcher, PageFetcher, read_pages
from tiffin.warehouse.store import Warehouse
from tiffin.warehouse.tables import TableSpec

# Map loyalty database tables and document store collections to their landing tables.
DATABASE_TABLES = {
    "ranks": "bonus_ranks",
    "users": "bonus_users",
    "outbox": "bonus_outbox",
}
COLLECTIONS = {
    "restaurants": "restaurant_docs",
    "users": "user_docs",
    "orders": "order_docs",
}

# Ingested export files, keyed by Spark's file listing metadata. Modified files are read again.
INGESTED_EXPORT_FILES = TableSpec(
    "intake",
    "export_files",
    {"path": "string", "length": "bigint", "modificationTime": "timestamp"},
    key=("path", "length", "modificationTime"),
    surrogate_id=False,
    partition_by=None,
)


class SourceIngestor:
    """Ingests source rows into `source_dir` and stores its cursors in the warehouse."""

    def __init__(self, warehouse: Warehouse, source_dir: str):
        self.spark = warehouse.spark
        self.cursors = warehouse.cursors
        self.damaged_lines = warehouse.damaged_lines
        self._read_exports = warehouse.table(INGESTED_EXPORT_FILES)
        self.landing = LandingZone(self.spark, source_dir)

    def _landed(self, name: str) -> DataFrame:
        empty_df = self.spark.createDataFrame([], SCHEMAS[name])
        empty_df.coalesce(1).write.mode("ignore").parquet(self.landing.path(name))
        return self.landing[name]

    def _append(self, name: str, df: DataFrame) -> None:
        raw_document_column = (
            {WHOLE_DOCUMENT: "string"} if WHOLE_DOCUMENT in df.columns else {}
        )
        df = conform(df, declared_columns(name) | raw_document_column)
        df.write.mode("append").parquet(self.landing.path(name))

    def _append_in_order(
        self, name: str, df: DataFrame, order_by: Sequence[str]
    ) -> None:
        (max_read_seq,) = self._landed(name).agg(F.max("read_seq")).first()
        self._append(
            name, number_rows(df, order_by, "read_seq", start=(max_read_seq or 0) + 1)
        )

    def loyalty_table(self, name: str, source: DatabaseTable | DataFrame) -> int:
        """Ingest the rows of a loyalty table that have a new id and return the row count."""
        workflow = f"intake_{name}"
        cursor = self.cursors.get(workflow)
        extracted_df = extract_rows(self.spark, source, declared_columns(name), cursor)
        batch = next_batch(materialize(extracted_df), [IdWatermark()], cursor)
        if batch.size:
            existing_ids_df = extract_rows(
                self.spark, self._landed(name), {"id": "bigint"}, cursor
            )
            self._append(name, batch.rows.join(existing_ids_df, "id", "left_anti"))
            self.cursors.save({workflow: batch.cursor})
        return batch.size

    def collection(self, name: str, documents_df: DataFrame) -> int:
        """Ingest new document versions from any connector in full and return their count.

        Versions are deduplicated by id, timestamp and content. Late-arriving versions and those
        with tied timestamps are still ingested, and overlapping reads create no duplicates.
        """
        if WHOLE_DOCUMENT not in documents_df.columns:
            documents_df = documents_df.withColumn(
                WHOLE_DOCUMENT, document_json(documents_df.schema)
            )
        renamed_df = documents_df.withColumnsRenamed(
            {v: k for k, v in SOURCE_FIELD_NAMES.items()}
        )
        columns = declared_columns(name) | {WHOLE_DOCUMENT: "string"}
        versions_df = materialize(filter_since_launch(conform(renamed_df, columns)))
        dedup_key = ["update_ts", "_id", WHOLE_DOCUMENT]
        existing_df = prefilter_by_keys(
            self._landed(name), versions_df.select("update_ts", "_id")
        )
        new_df, metrics = materialize_with_metrics(
            versions_df.dropDuplicates(dedup_key).join(
                existing_df, dedup_key, "left_anti"
            ),
            rows=count("*"),
        )
        if metrics["rows"]:
            self._append_in_order(name, new_df, dedup_key)
        return metrics["rows"]

    def export(self, name: str, export_dir: str) -> int:
        """Ingest documents from a directory's new JSON Lines files and quarantine corrupt lines."""
        files_df = self.spark.read.load(export_dir, "binaryFile").select(
            *INGESTED_EXPORT_FILES.key
        )
        new_files_df = materialize(files_df.subtract(self._read_exports.records()))
        paths = [row["path"] for row in new_files_df.collect()]
        if not paths:
            return 0
        columns = declared_columns(name)
        del columns["read_seq"]
        fields = (
            f"`{SOURCE_FIELD_NAMES.get(col, col)}` {dtype}"
            for col, dtype in columns.items()
        )
        export = read_export(self.spark, paths, ", ".join(fields))
        self.damaged_lines(name).insert_absent(export.damaged)
        ingested_count = self.collection(name, export.whole_documents())
        self._read_exports.insert_absent(new_files_df)
        return ingested_count

    def _feed(
        self,
        name: str,
        fetcher: PageFetcher,
        params: Mapping[str, object],
        fetched_at: datetime,
    ) -> int:
        items_df = read_pages(self.spark, fetcher, params)
        timestamped_df = items_df.withColumn("fetched_at", timestamp(fetched_at))
        self._append_in_order(name, timestamped_df, ["page_offset", "position"])
        return items_df.count()

    def couriers(self, fetcher: PageFetcher, fetched_at: datetime) -> int:
        """Ingest the full courier list and return the item count."""
        return self._feed("courier_feed", fetcher, {"sort_field": "id"}, fetched_at)

    def deliveries(
        self,
        fetcher: PageFetcher,
        fetched_at: datetime,
        lookback_days: int = LOOKBACK_DAYS,
        run_date: date | None = None,
        **params: str,
    ) -> int:
        """Ingest deliveries since the start of the lookback window and return the item count.

        The window is relative to `run_date` (the fetch date by default), so a missed day can be
        backfilled. `params` are extra request parameters, e.g. `sort_field` for stable pagination.
        """
        start = lookback_start(run_date or fetched_at.date(), lookback_days).isoformat(
            " "
        )
        return self._feed(
            "delivery_feed", fetcher, {"from": start, **params}, fetched_at
        )

    def courier_service(
        self,
        courier_fetcher: PageFetcher,
        delivery_fetcher: PageFetcher,
        fetched_at: datetime,
        run_date: date | None = None,
        lookback_days: int = LOOKBACK_DAYS,
    ) -> dict[str, int]:
        """Ingest both feeds for a logical date. A feed with a failed request writes no rows."""
        tasks = [
            partial(self.couriers, courier_fetcher, fetched_at),
            partial(
                self.deliveries, delivery_fetcher, fetched_at, lookback_days, run_date
            ),
        ]
        return dict(zip(FEED_TABLES, run_in_parallel(self.spark, tasks)))

    def run(
        self,
        systems: Mapping[str, Any],
        now: datetime,
        run_date: date | None = None,
        lookback_days: int = LOOKBACK_DAYS,
    ) -> dict[str, int]:
        """Ingest from the configured source systems and return the row count per table.

        `systems` may contain `loyalty` (a JDBC `url` and its `properties`), `documents` (a
        directory with one export per collection) and `couriers` (a base `url` and its `headers`).
        """
        row_counts = {}
        if "loyalty" in systems:
            for table, name in DATABASE_TABLES.items():
                source = DatabaseTable(name=table, **systems["loyalty"])
                row_counts[name] = self.loyalty_table(name, source)
        if "documents" in systems:
            for collection, name in COLLECTIONS.items():
                row_counts[name] = self.export(
                    name, f"{systems['documents']}/{collection}"
                )
        if "couriers" in systems:
            url = systems["couriers"]["url"]
            headers = systems["couriers"].get("headers", {})
            fetchers = (
                HttpPageFetcher(f"{url}/{name}", headers)
                for name in ("couriers", "deliveries")
            )
            row_counts |= self.courier_service(*fetchers, now, run_date, lookback_days)
        return row_counts
