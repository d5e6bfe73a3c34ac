"""Flag payouts that are outliers for their recipient, for review before payment.

Each payout is described by a few signals. A signal's baseline is the recipient's median, shrunk
toward the global median when the recipient has little history. Its spread is estimated from
payouts with a similar order count, since low-volume payouts vary more. Both statistics are
quantiles, so they are robust to the outliers being detected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    lit,
    median,
    percentile_approx,
)

from tiffin.plans.marts.figures import get_valid_payouts, get_valid_settlements
from tiffin.plans.model.views import open_model
from tiffin.session import materialize

_PRIOR_PERIODS = 3
# 90% of a normal distribution lies within this many standard deviations of the mean.
_Z_SCORE_90 = 1.645
# On the log scale; prevents a low-variance signal from flagging small changes.
_MIN_SPREAD = 0.1


def build_payout_signals(
    settlements_df: DataFrame, courier_payouts_df: DataFrame
) -> DataFrame:
    """Unpivot both marts into one row per payout and `signal`, with its `observed` value."""
    restaurant_signals_df = settlements_df.selectExpr(
        "'restaurant' AS party_type",
        "restaurant_id AS party_id",
        "settlement_date AS period_start",
        "restaurant_reward_sum AS payout",
        "orders_count",
        """stack(2,
            'payout', double(restaurant_reward_sum),
            'sales_per_order', double(orders_total_sum / orders_count)
        ) AS (signal, observed)""",
    )
    courier_signals_df = courier_payouts_df.selectExpr(
        "'courier' AS party_type",
        "courier_id AS party_id",
        "make_date(settlement_year, settlement_month, 1) AS period_start",
        "courier_reward_sum AS payout",
        "orders_count",
        """stack(3,
            'payout', double(courier_reward_sum),
            'earnings_per_delivery', double(courier_order_sum / orders_count),
            'tips_per_delivery', double(courier_tips_sum / orders_count)
        ) AS (signal, observed)""",
    )
    return restaurant_signals_df.unionByName(courier_signals_df)


def find_payout_outliers(signals_df: DataFrame, threshold: float) -> DataFrame:
    """Return payouts with a robust z-score above `threshold`, each with its top-scoring signal."""
    signals_df = materialize(
        signals_df.selectExpr(
            "*",
            "ln(1 + greatest(observed, 0)) AS level",
            "int(log2(orders_count)) AS volume",
        )
    )
    # Both broadcast tables are small: one row per signal, or per signal and log2 volume bucket.
    keys = ["party_type", "signal"]
    medians_df = signals_df.groupBy(*keys).agg(
        percentile_approx("level", 0.5).alias("overall")
    )
    party_window = Window.partitionBy(*keys, "party_id")
    weight = count("*").over(party_window) / (
        count("*").over(party_window) + _PRIOR_PERIODS
    )
    baseline = weight * median("level").over(party_window) + (1 - weight) * col(
        "overall"
    )
    baseline_df = signals_df.join(broadcast(medians_df), keys).withColumn(
        "norm", baseline
    )

    residual = col("level") - col("norm")
    spread = greatest(
        percentile_approx(F.abs(residual), 0.9) / _Z_SCORE_90, lit(_MIN_SPREAD)
    )
    spreads_df = baseline_df.groupBy(*keys, "volume").agg(spread.alias("spread"))
    evidence_expr = "struct(signal, observed, exp(norm) - 1 AS expected, score)"
    return (
        baseline_df.join(broadcast(spreads_df), [*keys, "volume"])
        .withColumn("score", residual / col("spread"))
        .filter(col("score") > threshold)
        .groupBy("party_type", "party_id", "period_start", "payout")
        .agg(expr(f"max_by({evidence_expr}, struct(score, signal))").alias("evidence"))
        .select("party_type", "party_id", "period_start", "payout", "evidence.*")
    )


def flag_unusual_payouts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    threshold: float = 3.5,
) -> DataFrame:
    """Return unusually high daily restaurant and monthly courier payouts, with the top signal."""
    model = open_model(spark, source_dir, warehouse_dir)
    signals_df = build_payout_signals(
        get_valid_settlements(model.sales), get_valid_payouts(model.deliveries)
    )
    return find_payout_outliers(signals_df, threshold)
