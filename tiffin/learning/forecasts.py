"""Top-down demand forecasts: forecast platform orders, then allocate them to restaurants.

Most restaurants close too few orders per day to estimate their own trend or weekly seasonality,
so both are fitted on the platform's daily totals.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, expr, lit, posexplode

from tiffin.plans.model.views import IS_CLOSED, open_model
from tiffin.session import materialize

HALF_LIFE_DAYS = 42
_DECAY = 0.5 ** (1 / HALF_LIFE_DAYS)

# Penalties, in equivalent days of data, that shrink the weekly slope toward 0 and weekday factors
# toward 1. They scale with the residual variance, so they only matter for short or noisy histories.
_SLOPE_PENALTY, _WEEKDAY_PENALTY = 400.0, 10.0
_FIT_ITERATIONS = 200


def forecast_platform_orders(
    daily_totals: Mapping[int, int], horizon: int
) -> list[float]:
    """Forecast orders for days 0 to `horizon` - 1 from the totals of days -1, -2 and so on.

    Fits (level + slope * week) * weekday factor as one weighted regression over all days,
    alternately solving for the trend and for the factors.
    """
    days = np.arange(min(daily_totals), 0)
    weeks = days // 7
    weekdays = days % 7
    weights = _DECAY ** -days.astype(float)
    orders = np.array([daily_totals.get(day, 0) for day in days], float)
    scale = np.average(orders, weights=weights) or 1.0
    orders = orders / scale
    factors = np.ones(7)
    noise_var = 1.0
    for _ in range(_FIT_ITERATIONS):
        features = np.stack([factors[weekdays], factors[weekdays] * weeks])
        normal_matrix = features * weights @ features.T + np.diag(
            [0, _SLOPE_PENALTY * noise_var]
        )
        level, slope = np.linalg.solve(normal_matrix, features @ (weights * orders))
        trend = level + slope * weeks
        prior = _WEEKDAY_PENALTY * noise_var
        observed = np.bincount(weekdays, weights * trend * orders, 7)
        factors = (observed + prior) / (
            np.bincount(weekdays, weights * trend**2, 7) + prior
        )
        mse = np.average((orders - trend * factors[weekdays]) ** 2, weights=weights)
        # The MSE is unreliable on a short history, so add a prior that decays as the history grows.
        noise_var = mse + 0.5 ** min(len(days), 60)
    steps = np.arange(horizon)
    return np.maximum(
        scale * (level + slope * (steps // 7)) * factors[steps % 7], 0
    ).tolist()


def forecast_orders(orders_df: DataFrame, start: date, horizon: int) -> DataFrame:
    """Forecast each restaurant's daily orders from `start` on, training only on earlier days."""
    daily_df = materialize(
        orders_df.groupBy(
            "restaurant_id",
            datediff(col("order_ts").cast("date"), lit(start)).alias("day"),
        ).agg(F.count("*").alias("orders"))
    )
    history_df = daily_df.filter("day < 0")
    daily_totals = dict(history_df.groupBy("day").sum("orders").collect()) or {-1: 0}
    platform_forecast = forecast_platform_orders(daily_totals, horizon)

    # Measure each restaurant's share over the period since its first order, at least one week.
    weighted_total = sum(count * _DECAY**-day for day, count in daily_totals.items())
    platform_rate = weighted_total / (1 - _DECAY ** max(7, -min(daily_totals))) or 1
    restaurant_rate = expr(
        f"sum(orders * pow({_DECAY}, -day)) / (1 - pow({_DECAY}, greatest(7, -min(day))))"
    )
    return (
        history_df.groupBy("restaurant_id")
        .agg((restaurant_rate / platform_rate).alias("share"))
        .select("*", posexplode(lit(platform_forecast)).alias("day", "expected"))
        .join(daily_df.filter("day >= 0"), ["restaurant_id", "day"], "left")
        .select(
            "restaurant_id",
            date_add(lit(start), "day").alias("forecast_date"),
            expr("coalesce(orders, 0) AS actual_orders"),
            expr("share * expected AS forecast_orders"),
        )
    )


def forecast_restaurant_orders(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    start: date = date(2024, 3, 18),
    horizon: int = 14,
) -> DataFrame:
    """Return forecast and actual counts of closed orders per restaurant and day."""
    closed_orders_df = open_model(spark, source_dir, warehouse_dir).orders.filter(
        IS_CLOSED
    )
    return forecast_orders(closed_orders_df, start, horizon)
