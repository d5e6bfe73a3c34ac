"""Compute connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of edges never grows, and long chains take a logarithmic number of iterations in practice.
Neighbourhoods are only aggregated to their minimum, so no task holds a full adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from tiffin.operators.keys import join_dimension
from tiffin.session import scratch_path


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    return join_dimension(edges, min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(smallest, low) AS low", "smallest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    return join_dimension(edges, min_neighbours, "high").selectExpr(
        "if(low = smallest, high, low) AS high",
        "smallest AS low",
        "moved OR low != smallest AS moved",
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `edges` has two columns of node ids; direction, duplicate edges and self-loops are ignored.
    """
    spark = edges.sparkSession
    edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    while True:
        observation = Observation()
        checkpoint_path = scratch_path(spark, "components")
        # Writing to Parquet truncates the lineage and resets the planner's size estimates.
        (
            _small_star(_large_star(edges))
            .groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
            .observe(observation, count_if("moved").alias("moved"))
            .drop("moved")
            .write.parquet(checkpoint_path)
        )
        edges = spark.read.schema(edges.schema).parquet(checkpoint_path)
        if not observation.get["moved"]:
            return edges.toDF("node", "root")


def group_by_shared_values(
    memberships: DataFrame, member_col: str, value_col: str
) -> DataFrame:
    """Assign each member a `group_id` and `group_size`, grouping transitively by shared values.

    Members sharing a value are linked to the smallest of them rather than pairwise, so each
    value produces one edge per member. Null values produce no edges.
    """
    non_null = memberships.filter(col(value_col).isNotNull())
    hubs = non_null.groupBy(value_col).agg(F.min(member_col).alias("_hub"))
    roots = find_component_roots(
        join_dimension(non_null, hubs, value_col).select(member_col, "_hub")
    )
    groups = (
        memberships.select(member_col)
        .distinct()
        .join(roots.withColumnRenamed("node", member_col), member_col, "left")
        .select(member_col, coalesce("root", member_col).alias("group_id"))
    )
    non_root_counts = roots.groupBy(col("root").alias("group_id")).agg(
        count("*").alias("others")
    )
    return join_dimension(groups, non_root_counts, "group_id", "left").selectExpr(
        member_col, "group_id", "1 + coalesce(others, 0) AS group_size"
    )
