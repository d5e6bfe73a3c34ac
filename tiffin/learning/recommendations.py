"""Recommend restaurants by their popularity within each user's community.

Communities are detected in the bipartite user-restaurant graph by alternately assigning users and
restaurants to the community with the largest modularity gain (Barber, 2007). All visits are used.
Each community ranks all the restaurants that its users order from; a user gets the top unvisited
restaurants from their community's ranking, falling back to the global ranking. The cost is linear
in the number of visits: no user is scored against every restaurant.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, row_number

from tiffin.functions.times import is_before
from tiffin.operators.keys import join_dimension, salted_join
from tiffin.operators.ordered import running_sum, with_running_columns
from tiffin.plans.model.views import IS_CLOSED, open_model
from tiffin.session import materialize, materialize_with_metrics

# Number of iterations that reassign restaurants, then users, to communities.
_PASSES = 2


def _assign_communities(
    visits_df: DataFrame, total_orders: int, node_col: str, neighbours_df: DataFrame
) -> DataFrame:
    """Assign each node to the community where its orders most exceed those expected by chance."""
    join_key = neighbours_df.columns[0]
    edges_df = (
        join_dimension(visits_df, neighbours_df, join_key)
        .groupBy(node_col, "community")
        .sum("orders")
    )
    edges_df = materialize(edges_df.toDF(node_col, "community", "orders"))
    for key, degree_col in ((node_col, "own"), ("community", "theirs")):
        edges_df = join_dimension(
            edges_df, edges_df.groupBy(key).agg(F.sum("orders").alias(degree_col)), key
        )
    best_community = expr(
        f"max_by(community, struct(orders - own / {total_orders} * theirs, community))"
    )
    return edges_df.groupBy(node_col).agg(best_community.alias("community"))


def detect_user_communities(visits_df: DataFrame, total_orders: int) -> DataFrame:
    """Assign each user a `community`, starting from one community per restaurant."""
    restaurants_df = visits_df.selectExpr(
        "restaurant_id", "restaurant_id AS community"
    ).distinct()
    users_df = _assign_communities(visits_df, total_orders, "user_id", restaurants_df)
    for _ in range(_PASSES):
        restaurants_df = _assign_communities(
            visits_df, total_orders, "restaurant_id", users_df
        )
        users_df = _assign_communities(
            visits_df, total_orders, "user_id", restaurants_df
        )
    return users_df


def recommend(orders_df: DataFrame, places: int) -> DataFrame:
    """Return the top `places` restaurants that each user in `orders_df` has not ordered from."""
    visits_df, metrics = materialize_with_metrics(
        orders_df.groupBy("user_id", "restaurant_id").agg(count("*").alias("orders")),
        orders=F.sum("orders"),
    )
    # The ranking key `chart` is an array, so the global key `[]` cannot collide with a community.
    memberships_df = materialize(
        detect_user_communities(visits_df, metrics["orders"] or 1)
        .join(visits_df.groupBy("user_id").agg(count("*").alias("tried")), "user_id")
        .selectExpr(
            "user_id", "tried", "explode(array(array(community), array())) AS chart"
        )
    )
    popularity_df = (
        visits_df.join(memberships_df, "user_id")
        .groupBy("chart", "restaurant_id")
        .agg((-count("*")).alias("fewer_users"))
    )
    rankings_df = with_running_columns(
        popularity_df,
        ["chart"],
        ["fewer_users", "restaurant_id"],
        rank=running_sum(lit(1)),
    ).selectExpr("struct(chart, rank) AS entry", "restaurant_id")

    # A user's top `places` unvisited restaurants must be within the first `tried + places` ranks.
    candidates_df = memberships_df.selectExpr(
        "*", f"explode(sequence(1L, tried + {places})) AS rank"
    )
    candidates_df = candidates_df.selectExpr("user_id", "struct(chart, rank) AS entry")
    rank_window = Window.partitionBy("user_id").orderBy("standing")
    return (
        salted_join(candidates_df, rankings_df, "entry", "user_id")
        .groupBy("user_id", "restaurant_id")
        .agg(expr("min(struct(-size(entry.chart), entry.rank)) AS standing"))
        .join(visits_df, ["user_id", "restaurant_id"], "left_anti")
        .select(
            "user_id", row_number().over(rank_window).alias("place"), "restaurant_id"
        )
        .filter(col("place") <= places)
    )


def recommend_restaurants(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cut: datetime = datetime(2024, 3, 1),
    places: int = 5,
) -> DataFrame:
    """Recommend unvisited restaurants to each user, based on closed orders placed before `cut`."""
    orders_df = open_model(spark, source_dir, warehouse_dir).orders
    return recommend(
        orders_df.filter(IS_CLOSED).filter(is_before("order_ts", cut)), places
    )
