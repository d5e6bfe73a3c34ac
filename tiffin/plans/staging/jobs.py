"""Jobs that load each source system into staging, in one pass or in batches of `batch_size` rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tiffin.functions.canonical import with_canonical_json
from tiffin.functions.times import is_before, lookback_start, midnight
from tiffin.operators.batches import IdWatermark, next_batch
from tiffin.operators.conform import union_all
from tiffin.operators.merge import diff_snapshots, deduplicate_batch
from tiffin.plans.staging.loads import (
    DOCUMENT_LOADS,
    FEED_LOADS,
    LAST_ITEM,
    LOYALTY_LOADS,
    ORDER_DOCUMENTS,
    feed_envelopes,
)
from tiffin.session import repartition_if_small
from tiffin.sources.landing import (
    FEED_TABLES,
    LOOKBACK_DAYS,
    LandingZone,
    Sources,
    filter_sources,
)
from tiffin.warehouse.catalog import STG_DELIVERIES
from tiffin.warehouse.loader import LoadSpec, get_valid_rows, run_in_batches, run_loads
from tiffin.warehouse.store import Warehouse


def read_staged_rows(warehouse: Warehouse, loads: Sequence[LoadSpec]) -> DataFrame:
    """Union the staging tables of the given loads, tagging each row with its `source_table`."""
    return union_all(
        warehouse.table(load.target)
        .records()
        .select(lit(load.source).alias("source_table"), "*")
        for load in loads
    )


def build_fetch_history(warehouse: Warehouse, sources: Sources) -> DataFrame:
    """Return staged couriers and deliveries with their first fetch time from the landing feeds."""
    feed_records = union_all(
        get_valid_rows(feed_envelopes(sources[name])).withColumn(
            "source_table", lit(name)
        )
        for name in FEED_TABLES
    )
    join_keys = ["source_table", "object_id"]
    first_fetches = feed_records.groupBy(*join_keys).agg(
        F.min("update_ts").alias("first_fetched_at")
    )
    return read_staged_rows(warehouse, FEED_LOADS).join(first_fetches, join_keys)


def _run_staging_loads(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    batch_size: int | None,
    loads: Sequence[LoadSpec],
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    run_in_batches(
        partial(run_loads, warehouse, loads, LandingZone(spark, source_dir)), batch_size
    )
    return read_staged_rows(warehouse, loads)


def stage_bonus_system(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Stage new loyalty ranks, members and outbox events, and return all staged rows."""
    return _run_staging_loads(
        spark, source_dir, warehouse_dir, batch_size, LOYALTY_LOADS
    )


def stage_order_system(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Stage the latest version of every restaurant, user and order document as JSON."""
    return _run_staging_loads(
        spark, source_dir, warehouse_dir, batch_size, DOCUMENT_LOADS
    )


def stage_courier_system(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Stage the latest record for every courier and delivery ever seen in the feeds."""
    return _run_staging_loads(
        spark, source_dir, warehouse_dir, batch_size, FEED_LOADS
    ).drop("read_seq")


def reload_lookback(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = date(2024, 3, 1),
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Upsert deliveries ordered within the lookback window to capture late arrivals and updates.

    An empty staging table is first backfilled with records fetched before `run_date`. Returns
    every staged delivery, and whether the reload `inserted`, `replaced` or `kept` it.
    """
    feed = LandingZone(spark, source_dir)["delivery_feed"]
    staging = Warehouse(spark, warehouse_dir).table(STG_DELIVERIES)
    fetched_before_run = is_before("fetched_at", midnight(run_date))
    if staging.is_empty():
        staging.merge(
            get_valid_rows(feed_envelopes(feed.filter(fetched_before_run))), LAST_ITEM
        )
    previous_snapshot = staging.records()

    updates = get_valid_rows(
        feed_envelopes(feed.filter(~fetched_before_run), "order_ts")
    ).filter(~is_before("order_ts", lookback_start(run_date, lookback_days)))
    staging.upsert(deduplicate_batch(updates, LAST_ITEM))
    return diff_snapshots(
        previous_snapshot, staging.records(), STG_DELIVERIES.key
    ).selectExpr(
        "object_id",
        "new.read_seq",
        "new.object_value",
        "decode(action, 'updated', 'replaced', 'unchanged', 'kept', action) AS action",
    )


def staged_order_changes(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = datetime(2024, 2, 1),
    consumer: str = "order_changes",
) -> DataFrame:
    """Stage new order documents and return the changes that `consumer` has not yet read.

    An empty staging table is first backfilled up to `cutoff`, and those rows count as consumed.
    The cursor tracks `change_seq`: an `updated` row keeps its ID, so an ID cursor would miss it.
    """
    sources = LandingZone(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    staging = warehouse.table(ORDER_DOCUMENTS.target)

    def stage_and_read_changes(run_sources: Sources) -> tuple[DataFrame, int]:
        run_loads(warehouse, [ORDER_DOCUMENTS], run_sources)
        cursor = warehouse.cursors.get(consumer)
        batch = next_batch(staging.read(), [IdWatermark("change_seq")], cursor)
        warehouse.cursors.save(
            {consumer: {**batch.cursor, "known_ids": staging.current().last_id}}
        )
        return batch.rows, cursor.get("known_ids", 0)

    if staging.is_empty():
        stage_and_read_changes(
            filter_sources(sources, order_docs=is_before("update_ts", cutoff))
        )
    changes, previous_max_id = stage_and_read_changes(sources)
    return changes.selectExpr(
        "object_id",
        "update_ts",
        "read_seq",
        "get_json_object(object_value, '$.final_status') AS final_status",
        f"if(id > {previous_max_id}, 'inserted', 'updated') AS action",
    )


def normalize_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert outbox payloads to canonical JSON so that equal values serialize identically."""
    outbox = repartition_if_small(LandingZone(spark, source_dir)["bonus_outbox"])
    return with_canonical_json(outbox, "event_value", "canonical").select(
        "id", "canonical"
    )
