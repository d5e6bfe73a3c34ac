"""Audits that reconcile the source systems with each other and with the load rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    expr,
    lit,
    max_by,
    min_by,
    sha2,
    struct,
    unhex,
    when,
)

from tiffin.functions.payloads import as_money
from tiffin.functions.payouts import (
    TOTAL_TYPE,
    coalesce_zero,
    restaurant_reward,
    to_money,
    total,
)
from tiffin.functions.times import truncate_to_seconds
from tiffin.operators.conform import union_all
from tiffin.operators.keys import join_dimension
from tiffin.operators.ordered import running_sum, with_running_columns
from tiffin.plans.model.loads import TIMESTAMPS
from tiffin.plans.model.views import IS_CLOSED, open_model
from tiffin.sources.landing import (
    LOOKBACK_DAYS,
    LandingZone,
    parse_feed_items,
    filter_payment_events,
    parse_payments,
    parse_balance_events,
)


def reconcile_order_totals(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List closed orders with missing sales, missing or multiple deliveries, or unequal totals."""
    model = open_model(spark, source_dir, warehouse_dir).computing_orders_once()
    key_cols = ("order_key", "restaurant_id")
    order_amounts = union_all(
        [
            model.orders.filter(IS_CLOSED).select(*key_cols),
            model.sales.filter(IS_CLOSED).select(*key_cols, "total_sum"),
            model.deliveries.filter(IS_CLOSED).select(*key_cols, "sum"),
        ]
    )
    finding_expr = """CASE
        WHEN sales_sum IS NULL AND deliveries = 0 THEN 'neither'
        WHEN sales_sum IS NULL THEN 'no_sales'
        WHEN deliveries = 0 THEN 'no_delivery'
        WHEN deliveries > 1 THEN 'several_deliveries'
        WHEN sales_sum != delivery_sum THEN 'amounts_differ'
    END AS finding"""
    return (
        order_amounts.groupBy(*key_cols)
        .agg(
            total("total_sum").alias("sales_sum"),
            total("sum").alias("delivery_sum"),
            count("sum").alias("deliveries"),
        )
        .selectExpr(*key_cols, finding_expr, "sales_sum", "delivery_sum", "deliveries")
        .filter("finding IS NOT NULL")
    )


def reconcile_member_balances(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare each balance reported in the outbox with the computed balance as of that event.

    Payments and balance events are unioned into one timeline per user to avoid joining them.
    """
    sources = LandingZone(spark, source_dir)
    reported_balances = parse_balance_events(sources["bonus_outbox"]).selectExpr(
        "id AS event_id", "event_ts", "member_id", "balance AS stated_balance"
    )
    members = sources["bonus_users"].selectExpr(
        "id AS member_id", "order_user_id AS user_id"
    )
    net_points = (
        open_model(spark, source_dir, warehouse_dir)
        .sales.groupBy("user_id", "event_ts")
        .agg(total(expr("bonus_grant - bonus_payment")).alias("points"))
    )
    # Payments have a null event_id here, so they sort before balance events on timestamp ties.
    timeline = with_running_columns(
        union_all(
            [
                join_dimension(reported_balances, members, "member_id", "left"),
                net_points,
            ]
        ),
        ["user_id"],
        ["event_ts", "event_id"],
        so_far=running_sum(coalesce_zero("points")),
    )
    finding_expr = """CASE
        WHEN member_id IS NULL OR stated_balance IS NULL THEN 'invalid'
        WHEN user_id IS NULL THEN 'unknown_member'
        WHEN stated_balance != so_far THEN 'differs'
        ELSE 'matches'
    END AS finding"""
    return timeline.filter("event_id IS NOT NULL").selectExpr(
        "event_id",
        "event_ts",
        "member_id",
        "user_id",
        "stated_balance",
        f"CAST(if(user_id IS NULL, NULL, so_far) AS {TOTAL_TYPE}) AS computed_balance",
        f"CAST(stated_balance - computed_balance AS {TOTAL_TYPE}) AS difference",
        finding_expr,
    )


def _find_duplicate_payment_events(outbox: DataFrame) -> DataFrame:
    """Find duplicate payment events by SHA-256 payload hash; `first_event_id` is the original."""
    events = filter_payment_events(outbox).withColumn(
        "digest", unhex(sha2("event_value", 256))
    )
    originals = (
        events.groupBy("digest")
        .agg(F.min("id").alias("first_event_id"), count("*").alias("sendings"))
        .filter("sendings > 1")
    )
    return join_dimension(events, originals, "digest").filter("id > first_event_id")


def repeated_bonus_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """List duplicate payments resent under a new id, and how much each inflates sales."""
    duplicates = _find_duplicate_payment_events(
        LandingZone(spark, source_dir)["bonus_outbox"]
    )
    duplicate_amount = aggregate(
        "payload.product_payments.product_cost",
        lit(0).cast(TOTAL_TYPE),
        lambda acc, cost: (acc + coalesce_zero(as_money(cost))).cast(TOTAL_TYPE),
    )
    return (
        parse_payments(duplicates, "product_cost")
        .filter("order_id IS NOT NULL")
        .select(
            col("id").alias("event_id"),
            "first_event_id",
            col("order_id").alias("order_key"),
            coalesce_zero(duplicate_amount).alias("repeated_sum"),
        )
    )


def resent_payment_impact(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare daily restaurant rewards before and after deduplicating resent payments.

    The settlement counts every event, so `overstated_by` is the potential overpayment.
    """
    duplicates = _find_duplicate_payment_events(
        LandingZone(spark, source_dir)["bonus_outbox"]
    ).selectExpr("id AS event_id", "first_event_id")
    is_original = col("first_event_id").isNull()

    def compute_reward(condition: Column) -> Column:
        sales_sum = F.sum(when(condition, col("total_sum")).otherwise(0))
        bonus_payment_sum = F.sum(when(condition, col("bonus_payment")).otherwise(0))
        return to_money(restaurant_reward(sales_sum, bonus_payment_sum))

    return (
        open_model(spark, source_dir, warehouse_dir)
        .sales.filter(IS_CLOSED)
        .join(duplicates, "event_id", "left")
        .groupBy("restaurant_id", col("order_ts").cast("date").alias("settlement_date"))
        .agg(
            count("first_event_id").alias("resent_lines"),
            compute_reward(lit(True)).alias("reward"),
            compute_reward(is_original).alias("corrected_reward"),
        )
        .filter("resent_lines > 0")
        .withColumn("overstated_by", to_money(expr("reward - corrected_reward")))
    )


def delivery_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """List deliveries whose first and latest records differ. The fact table has only the first."""
    fields = ("courier_id", "rate", "sum", "tip_sum")
    return (
        parse_feed_items(
            LandingZone(spark, source_dir)["delivery_feed"], "delivery_id", *fields
        )
        .filter("delivery_id IS NOT NULL")
        .select("delivery_id", "read_seq", *fields)
        .distinct()
        .groupBy("delivery_id")
        .agg(
            count("*").alias("item_count"),
            min_by(struct(*fields), "read_seq").alias("first"),
            max_by(struct(*fields), "read_seq").alias("last"),
        )
        .filter("first != last")
        .selectExpr(
            "delivery_id",
            "item_count",
            *(
                f"{prefix}.{name} AS {prefix}_{name}"
                for name in fields
                for prefix in ("first", "last")
            ),
        )
    )


def delivery_feed_lateness(
    spark: SparkSession, source_dir: str, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count deliveries by lag in days from order to first fetch, to size the lookback window."""
    lag_days = expr("datediff(date(fetched_at), date(order_ts))")
    histogram = (
        parse_feed_items(
            LandingZone(spark, source_dir)["delivery_feed"], "delivery_id", "order_ts"
        )
        .filter("delivery_id IS NOT NULL AND order_ts IS NOT NULL")
        .groupBy("delivery_id")
        .agg(min_by(lag_days, "read_seq").alias("lag_days"))
        .groupBy("lag_days")
        .agg(count("*").alias("deliveries"))
    )
    # The histogram has one row per day of lag, so these unpartitioned windows stay small.
    running_window = Window.orderBy("lag_days")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "covered_share": F.sum("deliveries").over(running_window)
            / F.sum("deliveries").over(full_window),
            "beyond_lookback": col("lag_days") > lookback_days,
        }
    )


def order_time_lookup_audit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count orders per day that a timestamp lookup on `update_ts` would drop or misdate."""
    model = open_model(spark, source_dir, warehouse_dir)
    orders = model.orders.select(
        col("order_ts").cast("date").alias("order_day"),
        truncate_to_seconds(col("update_ts")).alias("ts"),
    )
    timestamps = model.keys(TIMESTAMPS).selectExpr("ts", "date(ts) AS found_day")
    return (
        join_dimension(orders, timestamps, "ts", "left")
        .groupBy("order_day")
        .agg(
            count("*").alias("orders"),
            expr("count_if(found_day IS NULL)").alias("lost_orders"),
            expr("count_if(found_day != order_day)").alias("moved_orders"),
            expr("count_if(found_day = order_day)").alias("kept_orders"),
        )
    )
