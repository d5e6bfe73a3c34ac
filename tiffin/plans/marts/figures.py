"""Aggregations that compute the marts from the facts. Every amount is rounded exactly once."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, month, year

from tiffin.functions.payouts import (
    MONTHLY_SCALE,
    PROCESSING_FEE,
    PayScale,
    courier_earnings,
    courier_reward,
    processing_fee,
    restaurant_reward,
    to_money,
    total,
)
from tiffin.operators.constraints import first_violation
from tiffin.plans.model.views import IS_CLOSED, Model, aggregate_order_totals
from tiffin.warehouse.catalog import COURIER_LEDGER, SETTLEMENT_REPORT
from tiffin.warehouse.tables import TableSpec


def aggregate_daily_settlements(
    sales_df: DataFrame, fee: Decimal = PROCESSING_FEE
) -> DataFrame:
    """Aggregate closed-order sales by restaurant and order date, including fee and reward.

    The reward is negative on a day whose bonus payments exceed the restaurant's share.
    """
    return _aggregate_orders_by_day(aggregate_order_totals(sales_df), fee)


def _aggregate_orders_by_day(
    orders_df: DataFrame, fee: Decimal = PROCESSING_FEE
) -> DataFrame:
    sales_sum = total("total_sum")
    bonus_paid = total("bonus_payment")
    return (
        orders_df.filter(IS_CLOSED)
        .groupBy("restaurant_id", col("order_ts").cast("date").alias("settlement_date"))
        .agg(
            count("*").alias("orders_count"),
            to_money(sales_sum).alias("orders_total_sum"),
            to_money(bonus_paid).alias("orders_bonus_payment_sum"),
            to_money(F.sum("bonus_grant")).alias("orders_bonus_granted_sum"),
            to_money(processing_fee(sales_sum, fee)).alias("order_processing_fee"),
            to_money(restaurant_reward(sales_sum, bonus_paid, fee)).alias(
                "restaurant_reward_sum"
            ),
        )
    )


def group_by_courier_month(deliveries_df: DataFrame) -> GroupedData:
    """Group deliveries by courier and order month, regardless of order status."""
    return deliveries_df.groupBy(
        *(
            name
            for name in ("courier_id", "courier_name")
            if name in deliveries_df.columns
        ),
        year("order_ts").alias("settlement_year"),
        month("order_ts").alias("settlement_month"),
    )


def monthly_reward(scale: PayScale) -> Column:
    """Return an aggregate expression for a courier's monthly payout, including tips."""
    earnings = courier_earnings(col("sum"), col("rate"), scale)
    return to_money(courier_reward(earnings, F.sum("tip_sum")))


def aggregate_monthly_payouts(
    deliveries_df: DataFrame,
    scale: PayScale = MONTHLY_SCALE,
    fee: Decimal = PROCESSING_FEE,
) -> DataFrame:
    """Aggregate delivery totals, average rating and payout by courier and month."""
    earnings = courier_earnings(col("sum"), col("rate"), scale)
    avg_rating = F.sum("rate").cast("decimal(19,0)") / count("*")
    return group_by_courier_month(deliveries_df).agg(
        count("*").alias("orders_count"),
        to_money(F.sum("sum")).alias("orders_total_sum"),
        avg_rating.cast("decimal(3,2)").alias("rate_avg"),
        to_money(processing_fee(F.sum("sum"), fee)).alias("order_processing_fee"),
        to_money(earnings).alias("courier_order_sum"),
        to_money(F.sum("tip_sum")).alias("courier_tips_sum"),
        monthly_reward(scale).alias("courier_reward_sum"),
    )


def _filter_valid_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.filter(first_violation(spec.rules(*df.columns)).isNull())


def get_valid_settlements(sales_df: DataFrame) -> DataFrame:
    """Return the daily restaurant settlements that satisfy the settlement mart's constraints."""
    return _filter_valid_rows(aggregate_daily_settlements(sales_df), SETTLEMENT_REPORT)


def get_valid_payouts(deliveries_df: DataFrame) -> DataFrame:
    """Return the monthly courier payouts that satisfy the ledger's constraints."""
    return _filter_valid_rows(aggregate_monthly_payouts(deliveries_df), COURIER_LEDGER)


def build_settlement_rows(model: Model) -> DataFrame:
    """Build the settlement mart rows before validation, including days with a negative reward."""
    daily_df = _aggregate_orders_by_day(model.paid_orders).join(
        model.restaurants, "restaurant_id"
    )
    return daily_df.select(*SETTLEMENT_REPORT.columns)


def build_ledger_rows(model: Model, scale: PayScale = MONTHLY_SCALE) -> DataFrame:
    """Build the courier ledger rows before validation."""
    return aggregate_monthly_payouts(model.named_deliveries, scale).select(
        *COURIER_LEDGER.columns
    )
