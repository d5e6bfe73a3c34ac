"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_distinct, datediff, lit

from tiffin.functions.payouts import total
from tiffin.plans.model.views import IS_CLOSED, open_model
from tiffin.session import run_in_parallel, materialize_with_metrics

# K-means converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)

_FEATURES = {
    "recency": "-unix_date(last_day)",
    "frequency": "ln(orders)",
    "spending": "ln(1 + spent)",
}


def segment(sales: DataFrame, segments: int) -> DataFrame:
    """Cluster the users in `sales` with k-means on standardized RFM features."""
    users, metrics = materialize_with_metrics(
        sales.groupBy("user_id").agg(
            count_distinct("order_key").alias("orders"),
            total("total_sum").alias("spent"),
            F.max("order_ts").cast("date").alias("last_day"),
        ),
        today=F.max("last_day"),
        **{
            name: F.expr(f"struct(avg({expr}) AS mean, stddev_pop({expr}) AS spread)")
            for name, expr in _FEATURES.items()
        },
    )
    users = users.withColumn(
        "recency_days", datediff(lit(metrics["today"]), "last_day")
    )
    if metrics["today"] is None:
        return users.drop("last_day").withColumn("segment", lit(0))

    standardized = [
        (F.expr(expr) - metrics[name]["mean"]) / (metrics[name]["spread"] or 1)
        for name, expr in _FEATURES.items()
    ]
    features_df = users.withColumn("features", array_to_vector(array(*standardized)))
    estimators = [
        KMeans(k=segments, seed=seed, tol=0.01, predictionCol="segment")
        for seed in _SEEDS
    ]
    models = run_in_parallel(
        sales.sparkSession, [partial(kmeans.fit, features_df) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("last_day", "features")


def segment_users(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    segments: int = 5,
) -> DataFrame:
    """Assign each paying user to a segment based on sales from their closed orders."""
    return segment(
        open_model(spark, source_dir, warehouse_dir).sales.filter(IS_CLOSED), segments
    )
