"""Reports on order status transitions, courier activity and restaurant peak load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    floor,
    lag,
    lit,
    make_dt_interval,
    row_number,
    struct,
)

from tiffin.functions.payouts import total
from tiffin.functions.times import epoch_hour, seconds_between
from tiffin.operators.ordered import (
    lead_value,
    running_sum,
    filter_value_changes,
    with_running_columns,
)
from tiffin.plans.model.views import open_model
from tiffin.sources.landing import (
    LandingZone,
    parse_feed_items,
    filter_loadable_documents,
)


def order_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute counts and durations for each order status transition."""
    sort_cols = ["update_ts", "read_seq"]
    versions = (
        filter_loadable_documents(LandingZone(spark, source_dir)["order_docs"])
        .filter("final_status IS NOT NULL")
        .select("_id", "final_status", *sort_cols)
        .distinct()
    )
    status_changes = with_running_columns(
        filter_value_changes(versions, ["_id"], sort_cols, "final_status"),
        ["_id"],
        sort_cols,
        next_stay=lead_value(struct("final_status", "update_ts")),
    )
    duration_seconds = seconds_between(col("update_ts"), col("next_stay.update_ts"))
    return (
        status_changes.filter("next_stay IS NOT NULL")
        .groupBy(
            col("final_status").alias("from_status"),
            col("next_stay.final_status").alias("to_status"),
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("_id").alias("orders"),
            F.sum(duration_seconds).alias("total_seconds"),
            F.max(duration_seconds).alias("max_seconds"),
        )
    )


def courier_roster_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each courier's continuous periods on the daily roster (gaps and islands).

    A period ends when the courier is absent on a fetch day. Dates with no fetch are ignored.
    """
    feed = LandingZone(spark, source_dir)["courier_feed"].selectExpr(
        "*", "date(fetched_at) AS day"
    )
    # One row per calendar day keeps both the unpartitioned window and the broadcast small.
    fetch_days = (
        feed.select("day")
        .distinct()
        .withColumn("days_back", row_number().over(Window.orderBy(desc("day"))))
    )
    courier_days = (
        parse_feed_items(feed, "_id")
        .filter("_id != ''")
        .selectExpr("_id AS courier_id", "day")
        .distinct()
        .join(broadcast(fetch_days), "day")
    )
    day_window = Window.partitionBy("courier_id").orderBy("day")
    return (
        courier_days.withColumn(
            "spell", col("days_back") + row_number().over(day_window)
        )
        .groupBy("courier_id", "spell")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("fetch_days"),
            (F.min("days_back") == 1).alias("ongoing"),
        )
        .drop("spell")
    )


def sessionize_shifts(deliveries: DataFrame, max_gap_hours: int) -> DataFrame:
    """Sessionize each courier's deliveries into shifts, splitting on gaps over `max_gap_hours`.

    Deliveries in the same time bucket of that length always share a shift, so they are
    pre-aggregated. Each window partition then has a few rows per day, regardless of volume.
    """
    bucket = floor(epoch_hour(col("delivery_ts")) / max_gap_hours)
    buckets = deliveries.groupBy("courier_id", bucket.alias("slot")).agg(
        F.min("delivery_ts").alias("first_ts"),
        F.max("delivery_ts").alias("last_ts"),
        count("*").alias("deliveries"),
        total("sum").alias("sum"),
        total("tip_sum").alias("tip_sum"),
    )
    bucket_window = Window.partitionBy("courier_id").orderBy("slot")
    gap = col("first_ts") - lag("last_ts").over(bucket_window)
    return (
        buckets.withColumn(
            "after_pause", gap > make_dt_interval(hours=lit(max_gap_hours))
        )
        .withColumn("shift", count_if("after_pause").over(bucket_window))
        .groupBy("courier_id", "shift")
        .agg(
            F.min("first_ts").alias("shift_start"),
            F.max("last_ts").alias("shift_end"),
            F.sum("deliveries").alias("deliveries"),
            total("sum").alias("orders_total_sum"),
            total("tip_sum").alias("tips_sum"),
        )
        .drop("shift")
    )


def courier_shifts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    max_gap_hours: int = 2,
) -> DataFrame:
    """Return each courier's shifts, with order and tip totals."""
    return sessionize_shifts(
        open_model(spark, source_dir, warehouse_dir).deliveries, max_gap_hours
    )


def compute_peak_load(deliveries: DataFrame) -> DataFrame:
    """Compute peak concurrent orders per restaurant, each open from placement to last delivery."""
    deltas = (
        deliveries.groupBy("order_key", "restaurant_id", "order_ts")
        .agg(F.max("delivery_ts").alias("end_ts"))
        .filter("end_ts > order_ts")
        .selectExpr("restaurant_id", "stack(2, order_ts, 1, end_ts, -1) AS (ts, step)")
        .groupBy("restaurant_id", "ts")
        .agg(F.sum("step").alias("change"), expr("count_if(step > 0)").alias("placed"))
    )
    concurrent_orders = with_running_columns(
        deltas, ["restaurant_id"], ["ts"], under_way=running_sum(col("change"))
    )
    return concurrent_orders.groupBy("restaurant_id").agg(
        F.sum("placed").alias("orders"),
        F.max("under_way").alias("peak_orders"),
        expr("min_by(ts, struct(-under_way, ts))").alias("peak_ts"),
    )


def restaurant_peak_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each restaurant's peak number of concurrent orders and when it was first reached."""
    return compute_peak_load(open_model(spark, source_dir, warehouse_dir).deliveries)
