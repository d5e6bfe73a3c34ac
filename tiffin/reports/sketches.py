"""Approximate reports built on mergeable sketches of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from tiffin.functions.times import seconds_between
from tiffin.plans.model.views import open_model
from tiffin.sources.landing import LandingZone, explode_payment_lines
from tiffin.warehouse.store import Warehouse
from tiffin.warehouse.tables import TableSpec

# 2^13 registers give a standard error of 1.2% and use at most 8 kB.
_LOG_REGISTERS = 13

# Merge per-task sketches in two stages, so that no single task receives all of them.
_MERGE_GROUPS = 256

CUSTOMER_SKETCHES = TableSpec(
    "summaries",
    "restaurant_day_customers",
    {"restaurant_id": "string", "order_day": "date", "customers": "binary"},
    key=("restaurant_id", "order_day"),
    surrogate_id=False,
    partition_by="year(order_day) * 100 + month(order_day)",
)


def build_daily_customer_sketches(order_docs: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of distinct users per restaurant and order day."""
    # Hash ids first so that the empty string is counted; the sketch would otherwise skip it.
    customer_sketch = hll_sketch_agg(xxhash64("user_id"), _LOG_REGISTERS)
    return (
        order_docs.selectExpr(
            "restaurant.id AS restaurant_id",
            "date(order_date) AS order_day",
            "order_user.id AS user_id",
        )
        .dropna()
        .groupBy("restaurant_id", "order_day")
        .agg(customer_sketch.alias("customers"))
    )


def approx_restaurant_customers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert daily sketches and estimate monthly and overall distinct customers per restaurant."""
    sketch_table = Warehouse(spark, warehouse_dir).table(CUSTOMER_SKETCHES)
    sketch_table.upsert(
        build_daily_customer_sketches(LandingZone(spark, source_dir)["order_docs"])
    )
    month_expr = "format_string('%04d-%02d', year(order_day), month(order_day))"
    return (
        sketch_table.records()
        .selectExpr("*", f"explode(array({month_expr}, 'all')) AS period")
        .groupBy("restaurant_id", "period")
        .agg(hll_sketch_estimate(hll_union_agg("customers")).alias("customers"))
    )


def approx_delivery_time_quantiles(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate each restaurant's p50, p90 and p99 delivery time, in seconds.

    Each estimate is an observed duration with a rank error of at most 0.1% of the deliveries.
    """
    duration_seconds = seconds_between(col("order_ts"), col("delivery_ts"))
    return (
        open_model(spark, source_dir, warehouse_dir)
        .deliveries.filter("delivery_ts >= order_ts")
        .groupBy("restaurant_id")
        .agg(
            count("*").alias("deliveries"),
            percentile_approx(duration_seconds, [0.5, 0.9, 0.99], 2_000).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            "restaurant_id",
            "deliveries",
            "quantiles[0] AS p50_seconds",
            "quantiles[1] AS p90_seconds",
            "quantiles[2] AS p99_seconds",
        )
    )


def find_heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Find values in at least `share` of non-null rows, with a count `estimate` and row `total`.

    The frequent-items sketch overestimates by less than `0.25 * share`, so a threshold of
    `0.75 * share` gives no false negatives and reports no value below `0.5 * share`.
    """
    max_items_tracked = math.ceil(12 / share)
    top_k = math.ceil(2 / share)
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    return (
        df.filter(col(column).isNotNull())
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate({column}, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
        # Group by a constant so that empty input yields no rows instead of a null sketch.
        .groupBy(lit("all"))
        .agg(expr(top_k_expr).alias("top"), F.sum("rows").alias("total"))
        .select(inline("top").alias(column, "estimate"), "total")
        .filter(col("estimate") >= col("total") * (0.75 * share))
    )


def approx_frequent_products(
    spark: SparkSession, source_dir: str, share: float = 0.001
) -> DataFrame:
    """Estimate in a single pass which products make up at least `share` of all payment lines."""
    lines = explode_payment_lines(
        LandingZone(spark, source_dir)["bonus_outbox"], "product_id"
    )
    return find_heavy_hitters(lines, "product_id", share).toDF(
        "product_id", "lines_estimate", "total_lines"
    )
