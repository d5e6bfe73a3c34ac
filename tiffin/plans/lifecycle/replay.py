"""Replay history over several load cycles to show the warehouse state at each cutoff."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tiffin.functions.times import is_before
from tiffin.operators.conform import union_all
from tiffin.plans.lifecycle.cycle import control_totals, run_cycle
from tiffin.sources.landing import (
    DOCUMENT_TABLES,
    FEED_TABLES,
    LandingZone,
    Sources,
    filter_sources,
)
from tiffin.warehouse.catalog import MART_TABLES, MODEL_TABLES
from tiffin.warehouse.store import Warehouse


def sources_as_of(sources: Sources, cut: datetime) -> Sources:
    """Return the sources as of `cut`. The outbox grows in id order, regardless of event time."""
    (last_id,) = (
        sources["bonus_outbox"]
        .filter(is_before("event_ts", cut))
        .agg(F.max("id"))
        .first()
    )
    return filter_sources(
        sources,
        bonus_outbox=col("id") <= lit(last_id),
        **dict.fromkeys(DOCUMENT_TABLES, is_before("update_ts", cut)),
        **dict.fromkeys(FEED_TABLES, is_before("fetched_at", cut)),
    )


def warehouse_incremental_runs(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cuts: Sequence[datetime] = (datetime(2024, 1, 1), datetime(2024, 3, 1)),
    run: Callable[[Warehouse, Sources], object] = run_cycle,
) -> DataFrame:
    """Run one cycle per cutoff and a final one over all data; report control totals after each.

    Each cycle reopens the warehouse, as a scheduled job would, and is executed by `run`.
    """
    sources = LandingZone(spark, source_dir)
    root = Warehouse(spark, warehouse_dir).root
    reports = []
    for cycle, cut in enumerate([*cuts, None], start=1):
        warehouse = Warehouse(spark, root)
        run(warehouse, sources_as_of(sources, cut) if cut else sources)
        totals_df = control_totals(warehouse, (*MODEL_TABLES, *MART_TABLES)).drop(
            "layer"
        )
        reports.append(totals_df.select(lit(cycle).alias("cycle"), "*"))
    return union_all(reports)
