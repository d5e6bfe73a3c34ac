"""SCD Type 2 validity periods for history that the current-state dimensions do not retain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, year

from tiffin.functions.payloads import explode_elements
from tiffin.functions.times import OPEN_END_DATE, timestamp, truncate_to_seconds
from tiffin.operators.merge import last_per_key
from tiffin.operators.ordered import (
    lead_value,
    running_sum,
    filter_value_changes,
    with_running_columns,
)
from tiffin.plans.model.handlers import extract_restaurant_versions
from tiffin.sources.landing import LandingZone, filter_loadable_documents
from tiffin.warehouse.catalog import ORDER_YEAR_RANGE
from tiffin.warehouse.loader import get_valid_rows


def build_validity_periods(
    observations: DataFrame, key_column: str, value_column: str
) -> DataFrame:
    """Collapse consecutive equal values into periods, given one row per key and `active_from`.

    Periods are numbered per key in `version_no`, and each ends where the next one begins.
    """
    changes = filter_value_changes(
        observations.select(key_column, value_column, "active_from"),
        [key_column],
        ["active_from"],
        value_column,
    )
    periods = with_running_columns(
        changes,
        [key_column],
        ["active_from"],
        version_no=running_sum(lit(1)),
        next_start=lead_value(col("active_from")),
    )
    return periods.select(
        key_column,
        col("version_no").cast("int"),
        value_column,
        "active_from",
        coalesce("next_start", timestamp(OPEN_END_DATE)).alias("active_to"),
        col("next_start").isNull().alias("is_current"),
    )


def extract_list_prices(order_docs: DataFrame) -> DataFrame:
    """Extract one list price per product and order timestamp, truncated to seconds."""
    orders = filter_loadable_documents(order_docs).filter(
        ~ORDER_YEAR_RANGE.excludes(year("order_date"))
    )
    orders = orders.withColumn("active_from", truncate_to_seconds(col("order_date")))
    sequence_columns = ["update_ts", "read_seq", "line_no"]
    items = (
        explode_elements(orders, "order_items")
        .selectExpr(
            "element.id AS product_id",
            "active_from",
            "element.price AS product_price",
            *sequence_columns,
        )
        .dropna(subset=["product_id", "product_price"])
    )
    return last_per_key(items, ["product_id", "active_from"], sequence_columns).drop(
        *sequence_columns
    )


def restaurant_name_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return validity periods for restaurant names. Reverting to an old name starts a new period."""
    versions = get_valid_rows(
        extract_restaurant_versions(LandingZone(spark, source_dir)["restaurant_docs"])
    )
    names = last_per_key(versions, ["restaurant_id", "active_from"], ["read_seq"])
    return build_validity_periods(names, "restaurant_id", "restaurant_name")


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return validity periods for product list prices, reconstructed from order items."""
    prices = extract_list_prices(LandingZone(spark, source_dir)["order_docs"])
    return build_validity_periods(prices, "product_id", "product_price").select(
        "product_id", "active_from", "active_to", "product_price"
    )
