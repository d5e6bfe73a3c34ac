"""Test payouts against hand-computed values for tier boundaries and rounding-order edge cases."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.support import parse_ts, collect_sorted_rows
from tiffin.functions.payouts import MONTHLY_SCALE, PER_DELIVERY_SCALE
from tiffin.plans.marts.figures import (
    aggregate_monthly_payouts,
    aggregate_daily_settlements,
    get_valid_settlements,
)

# Each case lists input deliveries as (rate, sum, tip), followed by the expected average rating,
# fee, and (earnings, reward) under the monthly and per-delivery pay scales.
COURIER_MONTHS = {
    "a minimum per delivery can pay more": (
        [(3, "1000", "0"), (4, "5000", "100")],
        ("3.50", "1500.00", ("300.00", "395.00"), ("350.00", "445.00")),
    ),
    "exactly 4 is the second tier": (
        [(4, "1000", "0.10")],
        ("4.00", "250.00", ("150.00", "150.10"), ("150.00", "150.10")),
    ),
    "exactly 4.5 is the third tier": (
        [(4, "3000", "10"), (5, "3000", "0")],
        ("4.50", "1500.00", ("480.00", "489.50"), ("480.00", "489.50")),
    ),
    "4.8 is the top tier of one scale only": (
        [*[(5, "3000", "0")] * 4, (4, "3000", "0")],
        ("4.80", "3750.00", ("1500.00", "1500.00"), ("1200.00", "1200.00")),
    ),
    "half a cent rounds up": (
        [(5, "500.02", "0")],
        ("5.00", "125.01", ("200.00", "200.00"), ("200.00", "200.00")),
    ),
    "the unrounded mean picks the tier": (
        [*[(5, "1000", "0")] * 39, *[(4, "1000", "0")] * 10],
        ("4.80", "12250.00", ("8575.00", "8575.00"), ("8575.00", "8575.00")),
    ),
    "the reward is rounded once": (
        [(5, "2000.05", "0.10")],
        ("5.00", "500.01", ("200.01", "200.10"), ("200.01", "200.10")),
    ),
}


@pytest.mark.parametrize("scale", [MONTHLY_SCALE, PER_DELIVERY_SCALE])
def test_monthly_courier_payouts(spark, scale):
    deliveries_df = spark.createDataFrame(
        [
            (case, parse_ts("2024-01-31 23:50"), rating, Decimal(cost), Decimal(tip))
            for case, (rows, _) in COURIER_MONTHS.items()
            for rating, cost, tip in rows
        ],
        "courier_id string, order_ts timestamp_ntz, rate int, sum dec(14,2), tip_sum dec(14,2)",
    )
    metric_cols = (
        "rate_avg",
        "order_processing_fee",
        "courier_order_sum",
        "courier_reward_sum",
    )
    assert collect_sorted_rows(
        aggregate_monthly_payouts(deliveries_df, scale), "courier_id", *metric_cols
    ) == sorted(
        (case, *map(Decimal, (avg_rating, fee, *payouts[scale.minimum_per_delivery])))
        for case, (_, (avg_rating, fee, *payouts)) in COURIER_MONTHS.items()
    )


def test_daily_restaurant_settlements(spark):
    line_items = [
        ("fee and reward round separately", "200.10", "30"),
        ("fee and reward round separately", "150", "0"),
        ("negative", "100", "80"),
        ("rounds to zero", "0.01", "0.01"),
        ("too large", "999999999999", "0"),
        ("too large", "1", "0"),
    ]
    amounts_df = spark.createDataFrame(
        line_items, "restaurant_id string, cost string, paid string"
    )
    sales_df = amounts_df.selectExpr(
        "restaurant_id",
        "'o1' AS order_key",
        "'CLOSED' AS order_status",
        "TIMESTAMP_NTZ '2024-01-31 23:50:00' AS order_ts",
        "CAST(cost AS dec(14,2)) AS total_sum",
        "CAST(paid AS dec(14,2)) AS bonus_payment",
        "0 AS bonus_grant",
    )
    metric_cols = ("orders_count", "order_processing_fee", "restaurant_reward_sum")
    assert collect_sorted_rows(
        get_valid_settlements(sales_df), "restaurant_id", *metric_cols
    ) == [
        ("fee and reward round separately", 1, Decimal("87.53"), Decimal("232.58")),
        ("rounds to zero", 1, 0, 0),
    ]
    assert (1, 25, -5) in collect_sorted_rows(
        aggregate_daily_settlements(sales_df), *metric_cols
    )
