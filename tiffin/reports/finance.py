"""Reports built on the restaurant settlement and the courier ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lag, lead, lit

from tiffin.functions.payouts import (
    MONTHLY_SCALE,
    PER_DELIVERY_SCALE,
    TOTAL_TYPE,
    coalesce_zero,
    tier_number,
    to_money,
    total,
)
from tiffin.functions.times import month_start
from tiffin.operators.conform import union_all
from tiffin.plans.marts.figures import (
    group_by_courier_month,
    monthly_reward,
    get_valid_payouts,
    aggregate_daily_settlements,
    get_valid_settlements,
)
from tiffin.plans.model.views import open_model


def settlement_rejected_days(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List daily settlements rejected because bonus payments exceed the restaurant's share."""
    settlements = aggregate_daily_settlements(
        open_model(spark, source_dir, warehouse_dir).sales
    )
    return settlements.filter("restaurant_reward_sum < 0").drop(
        "orders_bonus_granted_sum", "order_processing_fee"
    )


def ledger_rule_gap(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List courier months whose reward differs between the monthly and per-delivery pay scales."""
    rating = col("rate")
    implemented_reward = monthly_reward(MONTHLY_SCALE)
    specified_reward = monthly_reward(PER_DELIVERY_SCALE)
    tier_differs = tier_number(rating, MONTHLY_SCALE) != tier_number(
        rating, PER_DELIVERY_SCALE
    )
    return (
        group_by_courier_month(open_model(spark, source_dir, warehouse_dir).deliveries)
        .agg(
            implemented_reward.alias("coded_reward"),
            specified_reward.alias("specified_reward"),
            to_money(specified_reward - implemented_reward).alias("gap"),
            tier_differs.alias("tier_differs"),
        )
        .filter("gap != 0")
    )


def monthly_platform_margin(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute monthly sales, fees, payouts and platform margin (fees minus delivery costs)."""
    model = open_model(spark, source_dir, warehouse_dir)
    month_cols = ("settlement_year", "settlement_month")
    restaurant_settlements = get_valid_settlements(model.sales).selectExpr(
        "year(settlement_date) AS settlement_year",
        "month(settlement_date) AS settlement_month",
        "orders_total_sum AS sales_sum",
        "order_processing_fee AS fee_sum",
        "restaurant_reward_sum AS restaurant_payout",
    )
    courier_payouts = get_valid_payouts(model.deliveries).selectExpr(
        *month_cols,
        "courier_order_sum AS delivery_cost",
        "courier_reward_sum AS courier_payout",
    )
    entries = union_all([restaurant_settlements, courier_payouts])
    return (
        entries.groupBy(*month_cols)
        .agg(
            *(
                coalesce_zero(total(name)).alias(name)
                for name in entries.drop(*month_cols).columns
            )
        )
        .withColumn("margin", expr("fee_sum - delivery_cost").cast(TOTAL_TYPE))
    )


def settlement_rollup(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate settlements by restaurant and month, with subtotals for each and a grand total."""
    amount_cols = ("orders_total_sum", "order_processing_fee", "restaurant_reward_sum")
    level_expr = (
        "array('restaurant_month', 'restaurant', 'month', 'total')[int(grouping_id())]"
    )
    return (
        get_valid_settlements(open_model(spark, source_dir, warehouse_dir).sales)
        .withColumn("month_start", month_start(col("settlement_date")))
        .cube("restaurant_id", "month_start")
        .agg(
            expr(level_expr).alias("level"),
            count("*").alias("settled_days"),
            F.sum("orders_count").alias("orders_count"),
            *(total(name).alias(name) for name in amount_cols),
        )
        .select(
            "level",
            "restaurant_id",
            "month_start",
            "settled_days",
            "orders_count",
            *amount_cols,
        )
    )


def restaurant_rolling_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute gap-filled daily sales per restaurant, with rolling 7-day and month-to-date totals.

    A restaurant has at most one row per day, so the date range bounds the window partition size.
    """
    settlements = get_valid_settlements(
        open_model(spark, source_dir, warehouse_dir).sales
    )
    restaurant_window = Window.partitionBy("restaurant_id")
    daily_sales = (
        settlements.withColumn(
            "next_date",
            lead("settlement_date").over(restaurant_window.orderBy("settlement_date")),
        )
        .withColumn("last_date", expr("coalesce(next_date - 1, settlement_date)"))
        .withColumn(
            "gap", expr("explode(sequence(0, datediff(last_date, settlement_date)))")
        )
        .selectExpr(
            "restaurant_id",
            "settlement_date + gap AS sales_date",
            f"CAST(if(gap = 0, orders_total_sum, 0) AS {TOTAL_TYPE}) AS day_sum",
        )
    )
    week_window = restaurant_window.orderBy("sales_date").rowsBetween(-6, 0)
    month_window = Window.partitionBy("restaurant_id", month_start(col("sales_date")))
    return daily_sales.withColumns(
        {
            "week_sum": F.sum("day_sum").over(week_window).cast(TOTAL_TYPE),
            "month_to_date_sum": F.sum("day_sum")
            .over(month_window.orderBy("sales_date"))
            .cast(TOTAL_TYPE),
        }
    )


def settlement_carry_forward(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute daily restaurant payouts, carrying negative rewards forward against later ones.

    Payouts are never reversed, so the cumulative payout is the running maximum of cumulative
    rewards, floored at zero. Debt is the cumulative payout minus cumulative rewards.
    """
    settlements = aggregate_daily_settlements(
        open_model(spark, source_dir, warehouse_dir).sales
    )
    date_window = Window.partitionBy("restaurant_id").orderBy("settlement_date")
    return (
        settlements.selectExpr(
            "restaurant_id", "settlement_date", "restaurant_reward_sum AS reward"
        )
        .filter("reward IS NOT NULL")
        .withColumn("earned", F.sum("reward").over(date_window))
        .withColumn("paid", greatest(F.max("earned").over(date_window), lit(0)))
        .withColumn("debt_after", expr("paid - earned").cast(TOTAL_TYPE))
        .select(
            "restaurant_id",
            "settlement_date",
            "reward",
            coalesce_zero(lag("debt_after").over(date_window)).alias("debt_before"),
            (col("paid") - coalesce_zero(lag("paid").over(date_window)))
            .cast(TOTAL_TYPE)
            .alias("payout"),
            "debt_after",
        )
    )
