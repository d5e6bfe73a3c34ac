"""Jobs that load a table as of a cutoff, apply the later changes, and report the result.

Their tables are stored in the `replays` layer, separate from the model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from tiffin.functions.payloads import MONEY, TIME
from tiffin.functions.times import is_before
from tiffin.operators.constraints import ConstraintViolation
from tiffin.operators.keys import join_dimension
from tiffin.operators.merge import (
    MergeRule,
    diff_snapshots,
    check_key_conflicts,
    last_per_key,
)
from tiffin.plans.model.loads import USERS
from tiffin.sources.landing import LandingZone, parse_feed_items, explode_payment_lines
from tiffin.warehouse.loader import get_valid_rows
from tiffin.warehouse.store import Warehouse
from tiffin.warehouse.tables import TableSpec

DEFAULT_CUT = datetime(2024, 2, 1)
ORDER_ATTRIBUTES = ("order_status", "restaurant_id", "user_id", "order_date")

_VERSION_COLUMNS = ("update_ts", "read_seq")
_USERS = replace(USERS.target, layer="replays")
_ORDERS = TableSpec(
    "replays",
    "orders",
    {
        "order_key": "string",
        "order_status": "string",
        "restaurant_id": "string",
        "user_id": "string",
        "order_date": TIME,
        "courier_id": "string",
    },
    key=("order_key",),
)
_RESTAURANTS = TableSpec(
    "replays",
    "restaurants",
    {"restaurant_id": "string", "restaurant_name": "string"},
    key=("restaurant_id",),
)
_SALES_LINES = TableSpec(
    "replays",
    "sales_lines",
    {
        "event_id": "bigint",
        "line_no": "int",
        "order_key": "string",
        "product_id": "string",
        "total_sum": MONEY,
        "load_no": "int",
    },
    key=("event_id", "line_no"),
    surrogate_id=False,
    partition_by=None,
)
_ORDER_KEYS = TableSpec(
    "replays",
    "order_keys",
    {"order_key": "string", "first_read_seq": "bigint", "load_no": "int"},
    key=("order_key",),
)


def _label_merge_actions(
    old_df: DataFrame, new_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Label each row after a merge with its `action`; keys not in the batch are `untouched`."""
    batch_keys_df = batch_df.select(key, lit(True).alias("offered")).distinct()
    return (
        diff_snapshots(old_df, new_df, [key])
        .join(batch_keys_df, key, "left")
        .selectExpr("new.*", "if(offered, action, 'untouched') AS action")
    )


def upsert_user_changes(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cut: datetime = DEFAULT_CUT,
) -> DataFrame:
    """Upsert user changes made at or after `cut` and report the merge action for each user."""
    versions_df = get_valid_rows(
        USERS.handler(LandingZone(spark, source_dir)[USERS.source])
    )
    table = Warehouse(spark, warehouse_dir).table(_USERS)
    table.merge(versions_df.filter(is_before("update_ts", cut)), USERS.rule)
    old_df = table.records().drop(*_VERSION_COLUMNS)

    batch_df = versions_df.filter(~is_before("update_ts", cut))
    table.merge(batch_df, USERS.rule)
    return _label_merge_actions(
        old_df, table.records().drop(*_VERSION_COLUMNS), batch_df, "user_id"
    )


def upsert_orders_keep_courier(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cut: datetime = DEFAULT_CUT,
    overwrite: Sequence[str] = ORDER_ATTRIBUTES,
) -> DataFrame:
    """Upsert order changes since `cut`, updating only the `overwrite` columns, even with nulls.

    Existing orders keep their courier; new orders have none.
    """
    sources = LandingZone(spark, source_dir)
    versions_df = sources["order_docs"].selectExpr(
        "_id AS order_key",
        "final_status AS order_status",
        "restaurant.id AS restaurant_id",
        "order_user.id AS user_id",
        "order_date",
        *_VERSION_COLUMNS,
    )
    couriers_df = (
        parse_feed_items(sources["delivery_feed"], "order_id", "courier_id")
        .groupBy(col("order_id").alias("order_key"))
        .agg(max_by("courier_id", "read_seq").alias("courier_id"))
    )
    table = Warehouse(spark, warehouse_dir).table(_ORDERS)
    initial_df = last_per_key(
        versions_df.filter(is_before("update_ts", cut)), _ORDERS.key, _VERSION_COLUMNS
    )
    table.upsert(initial_df.join(couriers_df, "order_key", "left"))
    old_df = table.records()

    batch_df = versions_df.filter(~is_before("update_ts", cut))
    table.merge(
        batch_df, MergeRule(_ORDERS.key, _VERSION_COLUMNS, update=tuple(overwrite))
    )
    actions_df = _label_merge_actions(old_df, table.records(), batch_df, "order_key")
    return actions_df.replace(
        {"updated": "matched", "unchanged": "matched"}, subset="action"
    )


def insert_strict_restaurants(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cut: datetime = DEFAULT_CUT,
) -> DataFrame:
    """Insert restaurant rows updated at or after `cut` and report unique key conflicts.

    Any conflict rejects the entire batch; the insert is then retried with the non-conflicting rows.
    """
    versions_df = LandingZone(spark, source_dir)["restaurant_docs"].selectExpr(
        "_id AS restaurant_id", "name AS restaurant_name", *_VERSION_COLUMNS
    )
    table = Warehouse(spark, warehouse_dir).table(_RESTAURANTS)
    table.upsert(versions_df.filter(is_before("update_ts", cut)), _VERSION_COLUMNS)
    existing_df = table.read()
    change_seq = table.current().change_seq

    batch_df = versions_df.filter(~is_before("update_ts", cut)).distinct()
    try:
        table.insert_strict(batch_df)
    except ConstraintViolation as violation:
        table.insert_strict(
            join_dimension(batch_df, violation.rows, "restaurant_id", "left_anti")
        )

    inserted_df = table.changed_after(change_seq)
    return (
        check_key_conflicts(existing_df, batch_df, _RESTAURANTS.key)
        .join(inserted_df.select("restaurant_id", "id"), "restaurant_id", "left")
        .selectExpr(
            "restaurant_id", "batch_rows", "in_target", "id IS NOT NULL AS inserted"
        )
    )


def replay_sales_append(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cut: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Append the payment lines before `cut`, then replay the full outbox into the same table.

    Lines are keyed by event id and line number, so the replay creates no duplicates and separate
    lines with identical values are all kept. `load_no` identifies the load that wrote each line.
    """
    outbox_df = LandingZone(spark, source_dir)["bonus_outbox"]
    table = Warehouse(spark, warehouse_dir).table(_SALES_LINES)
    for load_no, events_df in enumerate(
        [outbox_df.filter(is_before("event_ts", cut)), outbox_df], start=1
    ):
        lines_df = explode_payment_lines(
            events_df, "product_id", "product_cost"
        ).selectExpr(
            "id AS event_id",
            "line_no",
            "order_id AS order_key",
            "product_id",
            "product_cost AS total_sum",
            f"{load_no} AS load_no",
        )
        table.insert_absent(lines_df, unique_batch=True)
    return table.records()


def assign_surrogate_keys(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cut: datetime = DEFAULT_CUT,
) -> DataFrame:
    """Assign consecutive surrogate keys in arrival order to orders before `cut`, then the rest."""
    orders_df = LandingZone(spark, source_dir)["order_docs"]
    table = Warehouse(spark, warehouse_dir).table(_ORDER_KEYS)
    before_cutoff = is_before("update_ts", cut)
    for load_no, batch_df in enumerate(
        [orders_df.filter(before_cutoff), orders_df.filter(~before_cutoff)], start=1
    ):
        keys_df = batch_df.groupBy(col("_id").alias("order_key")).agg(
            F.min("read_seq").alias("first_read_seq"), lit(load_no).alias("load_no")
        )
        table.merge(
            keys_df, MergeRule(_ORDER_KEYS.key, update=()), number_by=["first_read_seq"]
        )
    return table.read().select("order_key", "id", "load_no")
