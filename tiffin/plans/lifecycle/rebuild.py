"""Rebuild the model and marts from staging alone when the sources are no longer available.

Staging holds only the latest version of each object, so an invalid version has no older one to
fall back on, and data that appeared only in superseded versions is missing.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, from_json

from tiffin.operators.batches import IdWatermark
from tiffin.plans.lifecycle.cycle import control_totals
from tiffin.plans.marts.refresh import refresh_marts
from tiffin.plans.model.loads import MODEL_LOADS, load_model
from tiffin.plans.staging.loads import DOCUMENT_LOADS, EVENTS, FEED_LOADS
from tiffin.sources.landing import (
    SOURCE_FIELD_NAMES,
    LandingZone,
    Sources,
    declared_columns,
)
from tiffin.warehouse.catalog import MART_TABLES, MODEL_TABLES
from tiffin.warehouse.loader import run_loads
from tiffin.warehouse.store import Warehouse

# The model loads, each with a separate cursor that tracks its staging table's `change_seq`.
LOADS_FROM_STAGING = tuple(
    replace(
        load,
        workflow=f"{load.workflow}_from_staging",
        marks=(IdWatermark("change_seq"),),
    )
    for load in MODEL_LOADS
)


def _parse_envelopes(df: DataFrame, source: str) -> DataFrame:
    """Parse the declared fields from staged JSON, matching on declared or source field names."""
    columns = declared_columns(source)
    fields = {
        name: columns[name]
        for name in columns.keys() - {"_id", "update_ts", "read_seq"}
    }
    aliases = {name: {name, SOURCE_FIELD_NAMES.get(name, name)} for name in fields}
    schema = ", ".join(
        f"`{alias}` {fields[name]}" for name in fields for alias in aliases[name]
    )
    # The explode blocks predicate pushdown, which could otherwise re-parse the JSON per field.
    parsed_df = df.withColumn("body", explode(array(from_json("object_value", schema))))
    return parsed_df.select(
        col("object_id").alias("_id"),
        "update_ts",
        "read_seq",
        "change_seq",
        *(
            coalesce(*(f"body.{alias}" for alias in sorted(aliases[n]))).alias(n)
            for n in fields
        ),
    )


def read_staged_sources(warehouse: Warehouse) -> Sources:
    """Read the staging tables with their source column names, plus `change_seq`."""
    sources = {EVENTS.source: warehouse.table(EVENTS.target).read()}
    for load in DOCUMENT_LOADS:
        sources[load.source] = _parse_envelopes(
            warehouse.table(load.target).read(), load.source
        )
    for load in FEED_LOADS:
        renames = {"object_value": "item", "update_ts": "fetched_at"}
        sources[load.source] = (
            warehouse.table(load.target).read().withColumnsRenamed(renames)
        )
    return sources


def load_model_from_staging(staging: Warehouse, target: Warehouse) -> None:
    """Update the model and marts in `target` from `staging`, which may be the same warehouse."""
    load_model(target, read_staged_sources(staging), LOADS_FROM_STAGING)
    refresh_marts(target)


def rebuild_from_staging(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the sources, build model and marts from staging alone, and report control totals."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_loads(
        warehouse,
        (EVENTS, *DOCUMENT_LOADS, *FEED_LOADS),
        LandingZone(spark, source_dir),
    )
    load_model_from_staging(warehouse, warehouse)
    return control_totals(warehouse, (*MODEL_TABLES, *MART_TABLES))
