"""Reports on products: best sellers, price discrepancies and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from tiffin.functions.payouts import TOTAL_TYPE, total
from tiffin.functions.times import month_start
from tiffin.operators.baskets import frequent_pairs
from tiffin.operators.keys import join_dimension
from tiffin.operators.ordered import as_of_join
from tiffin.plans.model.history import extract_list_prices
from tiffin.plans.model.views import IS_CLOSED, open_model
from tiffin.session import materialize
from tiffin.sources.landing import LandingZone


def top_products_per_restaurant(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    top_n: int = 3,
) -> DataFrame:
    """Return the `top_n` products per restaurant and month, by revenue from closed orders."""
    model = open_model(spark, source_dir, warehouse_dir)
    partition_cols = ("restaurant_id", "month_start")
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        desc("revenue"), "product_id"
    )
    top_products = (
        model.sales.filter(IS_CLOSED)
        .withColumn("month_start", month_start(col("order_ts")))
        .groupBy(*partition_cols, "product_id")
        .agg(F.sum("count").alias("units"), total("total_sum").alias("revenue"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
    )
    product_names = model.products.select("product_id", "product_name")
    return join_dimension(top_products, product_names, "product_id").select(
        *partition_cols, "place", "product_id", "product_name", "units", "revenue"
    )


def sales_price_as_of(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List sales lines whose price differs from the list price as of the order time."""
    lines = open_model(spark, source_dir, warehouse_dir).sales.select(
        "event_id", "line_no", "product_id", "order_ts", "price", "count"
    )
    prices = extract_list_prices(LandingZone(spark, source_dir)["order_docs"])
    return (
        as_of_join(lines, prices, ["product_id"], at="order_ts", since="active_from")
        .withColumnRenamed("product_price", "list_price")
        .filter("price IS DISTINCT FROM list_price")
        .withColumn("difference", expr("(price - list_price) * count").cast(TOTAL_TYPE))
        .drop("count")
    )


def products_bought_together(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    min_support: int = 3,
) -> DataFrame:
    """List product pairs bought together in at least `min_support` closed orders, with lift."""
    sales = open_model(spark, source_dir, warehouse_dir).sales.filter(IS_CLOSED)
    basket_items = materialize(
        sales.selectExpr("order_key AS basket", "product_id AS item").distinct()
    )
    basket_count = basket_items.select("basket").distinct().count()
    item_counts = basket_items.groupBy("item").count()
    pairs = frequent_pairs(basket_items, min_support).toDF(
        "product_a", "product_b", "orders_both"
    )
    for side in ("a", "b"):
        product_col = f"product_{side}"
        pairs = join_dimension(
            pairs, item_counts.toDF(product_col, f"orders_{side}"), product_col
        )
    return pairs.selectExpr(
        "*",
        f"double(orders_both) * {basket_count} / (double(orders_a) * orders_b) AS lift",
    )
