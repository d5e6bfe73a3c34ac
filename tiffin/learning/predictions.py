"""Predict an order's delivery time and cancellation risk from features known in advance.

Both models are regressions on basket size and target encodings of the order's restaurant, hour
and courier or user. They train on the orders before a cutoff and score the rest.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    hour,
    lit,
    log1p,
    stddev_pop,
    when,
)

from tiffin.functions.times import is_before, minutes_between
from tiffin.operators.keys import join_dimension
from tiffin.plans.model.views import Model, open_model
from tiffin.session import materialize, materialize_with_metrics
from tiffin.sources.landing import LandingZone

MAX_DELIVERY_MINUTES = 240

# Strength of the L2 penalty, as an equivalent number of labelled rows.
_REGULARIZATION_ROWS = 2


def with_target_encoding(
    examples_df: DataFrame, keys: Sequence[str], label_mean: float, prior_rows: float
) -> DataFrame:
    """Add `<key>_effect`, a leave-one-out target encoding of each key, centred on `label_mean`.

    Excluding the row's own label prevents target leakage. Smoothing with `prior_rows`
    pseudo-observations at the mean shrinks the effect of rare keys and gives unseen keys 0.
    """
    deviation = col("label") - label_mean
    own_count = deviation.isNotNull().cast("int")
    own_deviation = coalesce(deviation, lit(0))
    encoded_df = examples_df
    for key in keys:
        key_stats_df = examples_df.groupBy(key).agg(
            F.sum(own_count).alias("_rows"), F.sum(own_deviation).alias("_deviation")
        )
        effect = (col("_deviation") - own_deviation) / (
            col("_rows") - own_count + prior_rows
        )
        encoded_df = join_dimension(encoded_df, key_stats_df, key).select(
            *encoded_df.columns, effect.alias(f"{key}_effect")
        )
    return encoded_df


def predict_unlabelled(
    examples_df: DataFrame,
    keys: Sequence[str],
    family: str,
    prior_rows: float,
    default: float,
) -> DataFrame:
    """Fit a GLM on `items` and target-encoded `keys`; return unlabelled rows with `prediction`.

    Fitting is skipped only if the labels are all equal or all null; the prediction is then
    the constant label or `default`, respectively.
    """
    examples_df, label_stats = materialize_with_metrics(
        examples_df, rows=count("label"), mean=avg("label"), spread=stddev_pop("label")
    )
    label_mean = label_stats["mean"] if label_stats["rows"] else default
    if not label_stats["spread"]:
        return examples_df.filter("label IS NULL").withColumn(
            "prediction", lit(label_mean)
        )

    feature_cols = ["size", *(f"{key}_effect" for key in keys)]
    encoded_df = with_target_encoding(
        examples_df, keys, label_mean, prior_rows
    ).withColumn("size", log1p("items"))
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    features_df = assembler.transform(materialize(encoded_df))
    reg_param = _REGULARIZATION_ROWS / label_stats["rows"]
    regression = GeneralizedLinearRegression(
        family=family, regParam=reg_param, tol=1e-3
    )
    fitted_model = regression.fit(features_df.filter("label IS NOT NULL"))
    return fitted_model.transform(features_df.filter("label IS NULL"))


def _with_basket_sizes(model: Model, order_docs_df: DataFrame) -> DataFrame:
    """Return the model's orders with `items`, the item count of each order's current version."""
    sizes_df = order_docs_df.selectExpr(
        "read_seq", "coalesce(array_size(order_items), 0) AS items"
    )
    return model.orders.join(sizes_df.distinct(), "read_seq")


def predict_delivery_minutes(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cut: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Return predicted and actual delivery minutes for orders placed at or after `cut`.

    The target is the log of the duration, so effects are multiplicative and predictions positive.
    """
    model = open_model(spark, source_dir, warehouse_dir)
    basket_sizes_df = _with_basket_sizes(
        model, LandingZone(spark, source_dir)["order_docs"]
    )
    examples_df = (
        model.deliveries.select(
            "delivery_id",
            "order_key",
            "restaurant_id",
            "courier_id",
            hour("order_ts").alias("hour"),
            is_before("order_ts", cut).alias("is_past"),
            minutes_between(col("order_ts"), col("delivery_ts")).alias(
                "actual_minutes"
            ),
        )
        .filter(f"actual_minutes > 0 AND actual_minutes <= {MAX_DELIVERY_MINUTES}")
        .transform(
            join_dimension, basket_sizes_df.select("order_key", "items"), "order_key"
        )
        .selectExpr("*", "if(is_past, ln(actual_minutes), NULL) AS label")
    )
    keys = ("restaurant_id", "courier_id", "hour")
    scored_df = predict_unlabelled(
        examples_df, keys, "gaussian", prior_rows=2, default=math.log(45)
    )
    return scored_df.selectExpr(
        "delivery_id", "actual_minutes", "exp(prediction) AS predicted_minutes"
    )


def predict_order_cancellation(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cut: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Predict the cancellation probability of each finished order placed at or after `cut`."""
    model = open_model(spark, source_dir, warehouse_dir)
    examples_df = (
        _with_basket_sizes(model, LandingZone(spark, source_dir)["order_docs"])
        .filter("order_status IN ('CLOSED', 'CANCELLED')")
        .withColumn("cancelled", col("order_status") == "CANCELLED")
        .select(
            "order_key",
            "cancelled",
            "restaurant_id",
            "user_id",
            "items",
            hour("order_ts").alias("hour"),
            when(is_before("order_ts", cut), col("cancelled").cast("double")).alias(
                "label"
            ),
        )
    )
    keys = ("restaurant_id", "user_id", "hour")
    scored_df = predict_unlabelled(
        examples_df, keys, "binomial", prior_rows=20, default=0.5
    )
    return scored_df.selectExpr("order_key", "cancelled", "prediction AS probability")
