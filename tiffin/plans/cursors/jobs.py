"""Jobs that resume from the cursors in the landing zone's `load_cursors` table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tiffin.operators.batches import (
    IdWatermark,
    Watermark,
    TimestampWatermark,
    select_batch_rows,
    next_batch,
    position,
    filter_after_cursor,
)
from tiffin.operators.conform import union_all
from tiffin.operators.merge import MergeRule
from tiffin.operators.runs import plan_capped_runs
from tiffin.session import run_in_parallel
from tiffin.sources.landing import (
    DOCUMENT_TABLES,
    LOYALTY_TABLES,
    LandingZone,
    declared_columns,
    filter_payment_events,
)
from tiffin.sources.relational import DatabaseTable, extract_rows
from tiffin.warehouse.cursors import read_cursors
from tiffin.warehouse.store import Warehouse

EVENTS_PER_RUN = 1_000
DOCUMENTS_PER_RUN = 10_000

SOURCE_WATERMARKS: dict[str, Watermark] = {
    **dict.fromkeys(LOYALTY_TABLES, IdWatermark("id")),
    **dict.fromkeys(DOCUMENT_TABLES, TimestampWatermark("update_ts")),
}


def scan_relational(
    spark: SparkSession,
    source_dir: str,
    table: str = "bonus_outbox",
    database: DatabaseTable | None = None,
) -> DataFrame:
    """Extract a loyalty table's rows after its cursor, from `database` or else the landing zone."""
    sources = LandingZone(spark, source_dir)
    cursor = read_cursors(sources["load_cursors"], table)[table]
    return extract_rows(
        spark, database or sources[table], declared_columns(table), cursor
    )


def next_batch_by_id(
    spark: SparkSession,
    source_dir: str,
    workflow: str = "sales_facts",
    limit: int = EVENTS_PER_RUN,
) -> DataFrame:
    """Return a workflow's next `limit` unprocessed payment events, ordered by id."""
    sources = LandingZone(spark, source_dir)
    cursor = read_cursors(sources["load_cursors"], workflow)[workflow]
    events = filter_after_cursor(
        filter_payment_events(sources["bonus_outbox"]), [IdWatermark("id")], cursor
    )
    return events.orderBy("id").limit(limit)


def next_batch_by_time(
    spark: SparkSession, source_dir: str, limit: int = DOCUMENTS_PER_RUN
) -> DataFrame:
    """Return the oldest `limit` unread changes per collection, including ties at the cutoff."""
    sources = LandingZone(spark, source_dir)
    cursors = read_cursors(sources["load_cursors"], *DOCUMENT_TABLES)

    def read_batch(name: str) -> DataFrame:
        changes = sources[name].selectExpr("read_seq", "_id AS object_id", "update_ts")
        batch = select_batch_rows(
            changes,
            [SOURCE_WATERMARKS[name]],
            cursors[name],
            limit,
            identity=["read_seq"],
        )
        return batch.distinct().select(lit(name).alias("source_table"), "*")

    return union_all(
        run_in_parallel(spark, [partial(read_batch, name) for name in DOCUMENT_TABLES])
    )


def advance_cursors(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Copy the cursors into a warehouse and advance each source's cursor to the end of that source.

    This marks the sources as read without loading them, e.g. after restoring from a backup.
    Returns the stored cursors with the number of rows each one advanced past.
    """
    sources = LandingZone(spark, source_dir)
    cursor_store = Warehouse(spark, warehouse_dir).cursors
    insert_only_rule = MergeRule(("workflow_key",), sequence=("id",), update=())
    cursor_store.table.merge(
        sources["load_cursors"], insert_only_rule, number_by=["id"]
    )
    read_tasks = [
        partial(next_batch, sources[name], [mark], cursor_store.get(name))
        for name, mark in SOURCE_WATERMARKS.items()
    ]
    batches = dict(zip(SOURCE_WATERMARKS, run_in_parallel(spark, read_tasks)))
    next_cursors = {}
    for name, mark in SOURCE_WATERMARKS.items():
        cursor = batches[name].cursor
        next_cursors[name] = {
            **cursor,
            mark.setting: mark.encode(position(mark, cursor)),
        }
    cursor_store.save(next_cursors)

    def build_setting_expr(name: str, dtype: str, workflows: tuple[str, ...]) -> str:
        value = f"get_json_object(workflow_settings, '$.{name}')"
        return (
            f"CAST(if(workflow_key IN {workflows}, {value}, NULL) AS {dtype}) AS {name}"
        )

    row_count_entries = ", ".join(
        f"'{name}', {batch.size}L" for name, batch in batches.items()
    )
    return (
        cursor_store.table.records()
        .filter(col("workflow_key").isin(*SOURCE_WATERMARKS))
        .selectExpr(
            "workflow_key",
            f"map({row_count_entries})[workflow_key] AS rows_read",
            build_setting_expr(IdWatermark.setting, "bigint", LOYALTY_TABLES),
            build_setting_expr(
                TimestampWatermark.setting, "timestamp_ntz", DOCUMENT_TABLES
            ),
        )
    )


def drain_document_backlog(
    spark: SparkSession, source_dir: str, limit: int = DOCUMENTS_PER_RUN
) -> DataFrame:
    """Plan a full backfill of each collection, listing every capped run and its ending cursor."""
    sources = LandingZone(spark, source_dir)

    def plan_backfill(name: str) -> DataFrame:
        backlog = filter_after_cursor(sources[name], [SOURCE_WATERMARKS[name]], {})
        runs = plan_capped_runs(
            backlog.select("read_seq", "update_ts").distinct(), "update_ts", limit
        )
        return runs.selectExpr(
            f"'{name}' AS source_table",
            "run_no",
            "rows_taken",
            "update_ts AS cursor_ts",
        )

    return union_all(
        run_in_parallel(
            spark, [partial(plan_backfill, name) for name in DOCUMENT_TABLES]
        )
    )
