"""Reports on users: loyalty ranks, bonus balances, retention and duplicate accounts."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    months_between,
    nullif,
    translate,
    trim,
)

from tiffin.functions.payouts import TOTAL_TYPE, coalesce_zero, total
from tiffin.functions.times import month_start
from tiffin.operators.components import group_by_shared_values
from tiffin.operators.keys import join_dimension
from tiffin.operators.merge import last_per_key
from tiffin.operators.ordered import as_of_join, running_sum, with_running_columns
from tiffin.plans.model.views import IS_CLOSED, open_model
from tiffin.session import materialize
from tiffin.sources.landing import LandingZone, filter_loadable_documents


def loyalty_rank_assignment(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Assign each loyalty member a rank based on their total spend on closed orders."""
    sources = LandingZone(spark, source_dir)
    spending = (
        open_model(spark, source_dir, warehouse_dir)
        .sales.filter(IS_CLOSED)
        .groupBy("user_id")
        .agg(total("total_sum").alias("spent"))
    )
    members = sources["bonus_users"].selectExpr(
        "id AS member_id", "order_user_id AS user_id"
    )
    members = join_dimension(members, spending, "user_id", "left").withColumn(
        "spent", coalesce_zero("spent")
    )
    ranks = sources["bonus_ranks"].withColumnsRenamed(
        {"id": "rank_id", "name": "rank_name"}
    )
    rank_thresholds = last_per_key(ranks, ["min_payment_threshold"], ["rank_id"])
    return as_of_join(
        members, rank_thresholds, [], at="spent", since="min_payment_threshold"
    )


def bonus_running_balance(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each user's bonus points granted and spent per event, with the running balance."""
    events = (
        open_model(spark, source_dir, warehouse_dir)
        .sales.groupBy("event_id", "user_id", "event_ts")
        .agg(
            total("bonus_grant").alias("granted"), total("bonus_payment").alias("spent")
        )
    )
    balances = with_running_columns(
        events,
        ["user_id"],
        ["event_ts", "event_id"],
        balance=running_sum(expr("granted - spent")),
    )
    return balances.withColumn("balance", col("balance").cast(TOTAL_TYPE))


def user_cohort_retention(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute monthly retention by cohort, defined as the month of a user's first closed order.

    Orders are pre-aggregated by month, so each window partition has at most one row per month.
    """
    user_months = (
        open_model(spark, source_dir, warehouse_dir)
        .orders.filter(IS_CLOSED)
        .groupBy("user_id", month_start(col("order_ts")).alias("month"))
        .agg(count("*").alias("orders"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    )
    months_since = months_between("month", "cohort_month").cast("int")
    return (
        user_months.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_users"), F.sum("orders").alias("orders"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_month")),
        )
        .selectExpr("*", "active_users / cohort_users AS retention")
    )


def linked_user_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group accounts into connected components by shared current or historical logins.

    Logins are normalized by trimming spaces and lowercasing ASCII letters only.
    """
    login = nullif(translate(trim("login"), ascii_uppercase, ascii_lowercase), lit(""))
    logins = filter_loadable_documents(
        LandingZone(spark, source_dir)["user_docs"]
    ).select(col("_id").alias("user_id"), login.alias("login"))
    return group_by_shared_values(materialize(logins.distinct()), "user_id", "login")
