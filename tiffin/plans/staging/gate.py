"""Strict outbox staging: an invalid event blocks all subsequent events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from tiffin.operators.batches import (
    INITIAL_ID_WATERMARK,
    IdWatermark,
    filter_after_cursor,
)
from tiffin.operators.keys import number_rows
from tiffin.plans.staging.loads import EVENTS
from tiffin.session import materialize_with_metrics
from tiffin.sources.landing import LandingZone
from tiffin.warehouse.store import Warehouse

_OUTBOX_WATERMARK = IdWatermark("id", start=None)


def validate_batches(events: DataFrame, batch_size: int) -> DataFrame:
    """Split events into batches in ID order and determine which can be committed.

    All batches are validated at once. A batch with an invalid event is marked `failed`; a valid
    batch is `committed` before the first failure and `blocked` after it.
    """
    validation_results = EVENTS.handler(events).select(
        "id", col("reason").isNotNull().alias("is_bad")
    )
    batches, metrics = materialize_with_metrics(
        number_rows(validation_results, ["id"], "position", start=0)
        .groupBy(expr(f"position div {batch_size} + 1").alias("batch_no"))
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            count("*").alias("events"),
            count_if("is_bad").alias("bad_events"),
        ),
        first_failure=expr("min(if(bad_events > 0, batch_no, NULL))"),
    )
    status = (
        when(col("bad_events") > 0, "failed")
        .when(col("batch_no") > lit(metrics["first_failure"]), "blocked")
        .otherwise("committed")
    )
    return batches.withColumn("status", status)


def outbox_batch_gate(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batch_size: int = 100,
) -> DataFrame:
    """Stage the outbox in atomic batches and return the status of each batch.

    One invalid event fails its batch, and the cursor stops before it until the source is fixed.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    cursor = warehouse.cursors.get(EVENTS.workflow)
    events = filter_after_cursor(
        LandingZone(spark, source_dir)[EVENTS.source], [_OUTBOX_WATERMARK], cursor
    )
    batches = validate_batches(events, batch_size)

    (last_id,) = batches.filter("status = 'committed'").agg(F.max("last_id")).first()
    if last_id is not None:
        warehouse.table(EVENTS.target).merge(
            events.filter(col("id") <= last_id), EVENTS.rule
        )
        cursor = {**cursor, _OUTBOX_WATERMARK.setting: last_id}
    warehouse.cursors.save(
        {EVENTS.workflow: {_OUTBOX_WATERMARK.setting: INITIAL_ID_WATERMARK, **cursor}}
    )
    return batches
