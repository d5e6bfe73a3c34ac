"""Jobs that incrementally load one or all model tables and return the result.

Each job first loads the dimensions that its table references. Invalid rows are quarantined,
and rows with unresolved foreign keys stay pending for the next run. With a `batch_size`, a job
processes each source in batches of that many rows, committing its cursors after each batch.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from tiffin.functions.payouts import coalesce_zero, total
from tiffin.functions.times import is_before
from tiffin.operators.merge import diff_snapshots
from tiffin.plans.model import loads
from tiffin.plans.model.views import ORDER_COLUMNS, StoredModel
from tiffin.sources.landing import DOCUMENT_TABLES, LandingZone, filter_sources
from tiffin.warehouse import catalog
from tiffin.warehouse.loader import LoadSpec, run_in_batches
from tiffin.warehouse.store import Warehouse

SALES_COLUMNS = (
    "event_id",
    "line_no",
    "order_key",
    "product_id",
    "count",
    "price",
    "total_sum",
    "bonus_payment",
    "bonus_grant",
)
DELIVERY_COLUMNS = (
    "delivery_id",
    "order_key",
    "courier_id",
    "delivery_ts",
    "rate",
    "sum",
    "tip_sum",
)


def _load_stored_model(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    batch_size: int | None,
    *requested_loads: LoadSpec,
) -> StoredModel:
    warehouse = Warehouse(spark, warehouse_dir)
    sources = LandingZone(spark, source_dir)
    load_batch = partial(
        loads.load_model,
        warehouse,
        sources,
        loads.with_dimension_dependencies(*requested_loads),
    )
    run_in_batches(load_batch, batch_size)
    return StoredModel(warehouse)


def dim_users(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Load the user dimension: the current name and login of every user."""
    model = _load_stored_model(
        spark, source_dir, warehouse_dir, batch_size, loads.USERS
    )
    return model.rows(loads.USERS).drop("update_ts", "read_seq")


def dim_restaurants(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Load the restaurant dimension: every restaurant's current name and effective timestamp."""
    model = _load_stored_model(
        spark, source_dir, warehouse_dir, batch_size, loads.RESTAURANTS
    )
    return model.rows(loads.RESTAURANTS).drop("read_seq")


def dim_timestamps(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Load the time dimension: distinct order timestamps, truncated to seconds."""
    model = _load_stored_model(
        spark, source_dir, warehouse_dir, batch_size, loads.TIMESTAMPS
    )
    return model.rows(loads.TIMESTAMPS)


def dim_products(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Load the product dimension: the name, price and restaurant last seen in an order."""
    model = _load_stored_model(
        spark, source_dir, warehouse_dir, batch_size, loads.PRODUCTS
    )
    return model.products.select(
        "product_id",
        "restaurant_id",
        "product_name",
        "product_price",
        "active_from",
        "active_to",
    )


def dim_orders(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Load the order dimension: each order's current status, restaurant, user and timestamp."""
    model = _load_stored_model(
        spark, source_dir, warehouse_dir, batch_size, loads.ORDERS
    )
    return model.orders.select(*ORDER_COLUMNS)


def dim_couriers(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Load the courier dimension: the latest name of every courier ever seen in the feed."""
    model = _load_stored_model(
        spark, source_dir, warehouse_dir, batch_size, loads.COURIERS
    )
    return model.couriers


def fact_product_sales(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Load the sales fact: one row per payment line with a matching order and product."""
    model = _load_stored_model(
        spark, source_dir, warehouse_dir, batch_size, loads.SALES
    )
    return model.sales.select(*SALES_COLUMNS)


def fact_deliveries(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Load the delivery fact: time, rating, sum and tip from each delivery's first valid record."""
    model = _load_stored_model(
        spark, source_dir, warehouse_dir, batch_size, loads.DELIVERIES
    )
    return model.deliveries.select(*DELIVERY_COLUMNS)


def assign_order_courier(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Set each stored order's courier from its latest delivery; an unknown courier is null."""
    model = _load_stored_model(
        spark, source_dir, warehouse_dir, batch_size, loads.ORDER_COURIERS
    )
    orders = model.table(catalog.DM_ORDERS)
    couriers = model.table(catalog.DM_COURIERS)
    return orders.join(couriers, orders["courier_id"] == couriers["id"], "left").select(
        "order_key", "order_status", "delivery_id", couriers["courier_id"]
    )


def build_order_overview(model: StoredModel) -> DataFrame:
    """Return one row per stored order, with its dimension attributes and fact aggregates."""
    orders = model.table(catalog.DM_ORDERS).withColumnRenamed("id", "order_id")
    for foreign_key, attribute_expr in {
        "timestamp_id": "ts AS order_ts",
        "user_id": "user_login",
        "restaurant_id": "restaurant_name",
        "courier_id": "courier_name",
    }.items():
        dimension_df = model.table(catalog.DM_ORDERS.references[foreign_key])
        orders = orders.join(
            dimension_df.selectExpr(f"id AS {foreign_key}", attribute_expr),
            foreign_key,
            "left",
        )
    sales_totals = (
        model.table(catalog.FCT_PRODUCT_SALES)
        .groupBy("order_id")
        .agg(
            count("*").alias("sales_lines"),
            count_distinct("product_id").alias("products"),
            total("total_sum").alias("sales_sum"),
        )
    )
    delivery_counts = (
        model.table(catalog.FCT_DELIVERIES)
        .groupBy("order_id")
        .agg(count("*").alias("deliveries"))
    )
    return (
        orders.join(sales_totals, "order_id", "left")
        .join(delivery_counts, "order_id", "left")
        .fillna(0, ["sales_lines", "products", "deliveries"])
        .select(
            "order_key",
            "order_status",
            "order_ts",
            "user_login",
            "restaurant_name",
            "courier_name",
            "sales_lines",
            "products",
            coalesce_zero("sales_sum").alias("sales_sum"),
            "deliveries",
        )
    )


def load_model_layer(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Load all six dimensions and both facts, and return an overview of every order."""
    model = _load_stored_model(
        spark, source_dir, warehouse_dir, batch_size, *loads.MODEL_LOADS
    )
    return build_order_overview(model)


def retry_pending_orders(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = datetime(2024, 2, 1),
) -> DataFrame:
    """Load orders in two runs, split at `cutoff`, and return versions left pending by either run.

    Each row reports the run in which the version first became pending, which dimension was
    missing, and whether the second run resolved it.
    """
    sources = LandingZone(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    sources_before_cutoff = filter_sources(
        sources, **dict.fromkeys(DOCUMENT_TABLES, is_before("update_ts", cutoff))
    )
    pending = warehouse.pending(loads.ORDERS.workflow)
    empty_df = spark.createDataFrame(
        [], "read_seq bigint, order_key string, waiting_for string"
    )
    pending_snapshots = []
    for run_sources in (sources_before_cutoff, sources):
        loads.load_model(
            warehouse, run_sources, loads.with_dimension_dependencies(loads.ORDERS)
        )
        pending_snapshots.append(
            empty_df if pending.is_empty() else pending.read().select(*empty_df.columns)
        )

    waited_for_expr = f"""CASE coalesce(old.waiting_for, new.waiting_for)
        WHEN '{catalog.DM_RESTAURANTS.name}' THEN 'restaurant'
        WHEN '{catalog.DM_USERS.name}' THEN 'user'
        ELSE 'both'
    END AS waited_for"""
    return diff_snapshots(*pending_snapshots, key=["read_seq", "order_key"]).selectExpr(
        "read_seq",
        "order_key",
        "if(old IS NULL, 2, 1) AS first_run",
        waited_for_expr,
        "new IS NULL AS resolved",
    )
