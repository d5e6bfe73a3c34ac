"""Two custom consumers of the order documents, each with its own handler, table and cursor."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tiffin.functions.payloads import explode_elements
from tiffin.operators.batches import IdWatermark
from tiffin.operators.conform import union_all
from tiffin.operators.merge import MergeRule
from tiffin.sources.landing import LandingZone
from tiffin.warehouse.loader import (
    LoadSpec,
    LoadOptions,
    run_until_caught_up,
    run_loads,
)
from tiffin.warehouse.store import Warehouse
from tiffin.warehouse.tables import TableSpec


def extract_order_lines(order_docs: DataFrame) -> DataFrame:
    """Extract the product id of each line item in each order version."""
    return (
        explode_elements(order_docs, "order_items")
        .selectExpr("read_seq", "line_no", "_id AS order_key", "element.id AS value")
        .filter("value IS NOT NULL")
    )


def extract_order_notes(order_docs: DataFrame) -> DataFrame:
    """Extract the note from each order version that has one."""
    return order_docs.filter("note IS NOT NULL").selectExpr(
        "read_seq", "0 AS line_no", "_id AS order_key", "note AS value"
    )


def _build_consumer_load(
    workflow: str, handler: Callable[[DataFrame], DataFrame]
) -> LoadSpec:
    target = TableSpec(
        "extracts",
        workflow,
        {
            "read_seq": "bigint",
            "line_no": "int",
            "order_key": "string",
            "value": "string",
        },
        key=("read_seq", "line_no"),
        surrogate_id=False,
        partition_by=None,
    )
    marks = [IdWatermark("read_seq", start=None)]
    return LoadSpec(
        workflow, "order_docs", marks, handler, target, MergeRule(target.key, update=())
    )


ORDER_LINES = _build_consumer_load("order_lines", extract_order_lines)
ORDER_NOTES = _build_consumer_load("order_notes", extract_order_notes)


def custom_handler_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    initial_batch_size: int = 1_000,
) -> DataFrame:
    """Run both consumers until they are caught up and return the union of their tables.

    The order lines consumer first loads `initial_batch_size` rows on its own, so the two resume
    from different offsets in the same source.
    """
    sources = LandingZone(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    consumers = (ORDER_LINES, ORDER_NOTES)
    run_loads(warehouse, [ORDER_LINES], sources, LoadOptions(limit=initial_batch_size))
    run_until_caught_up(warehouse, consumers, sources)
    return union_all(
        warehouse.table(load.target)
        .records()
        .select(lit(load.workflow).alias("workflow_key"), "*")
        for load in consumers
    )
