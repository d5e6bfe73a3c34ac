"""Exact co-occurrence counts for item pairs that meet a minimum support.

Generating all pairs is quadratic in basket size. Prefix filtering from set-similarity joins
(Chaudhuri, Ganti and Kaushik, 2006) avoids that cost for large baskets: with baskets sorted by
size, if two items share s baskets, the smallest shared one cannot be among the s - 1 largest
baskets of either item. Each item's largest baskets are therefore excluded from candidate
generation and probed afterwards. The very largest baskets generate no pairs at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number

from tiffin.operators.keys import join_dimension
from tiffin.session import materialize

ITEMS_PER_TILE = 512


def _generate_candidate_pairs(prefix: DataFrame, items_per_tile: int) -> DataFrame:
    """Return pairs `first` < `second` (by `horizon`, then item) and their `shared` prefix basket count.

    Large baskets are hashed into buckets of about `items_per_tile` items. Each pair of buckets
    gets its own join key, which spreads the self-join across many tasks.
    """
    bucketed = prefix.selectExpr(
        "basket",
        "struct(horizon, item) AS entry",
        f"int(ceil(size / {items_per_tile})) AS hands",
        "pmod(hash(item), hands) AS hand",
    )
    all_buckets = "explode(sequence(0, hands - 1))"
    left = bucketed.selectExpr(
        "basket", "entry AS first", "hand AS row", f"{all_buckets} AS column"
    )
    right = bucketed.selectExpr(
        "basket", "entry AS second", f"{all_buckets} AS row", "hand AS column"
    )
    return (
        left.join(right, ["basket", "row", "column"])
        .filter("first < second")
        .groupBy(col("first.item").alias("first"), col("second.item").alias("second"))
        .agg(count("*").alias("shared"))
    )


def frequent_pairs(
    basket_items: DataFrame, min_support: int, items_per_tile: int = ITEMS_PER_TILE
) -> DataFrame:
    """Return pairs `item_a` < `item_b` whose basket count, `together`, is at least `min_support`.

    `basket_items` must have one row per `basket` and `item`, and is read several times.
    """
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    with_sizes = materialize(join_dimension(basket_items, basket_sizes, "basket"))
    # Spark also applies the rank limit before the shuffle, so popular items don't cause skew.
    largest_first = Window.partitionBy("item").orderBy(desc("size"), desc("basket"))
    suffixes = materialize(
        with_sizes.withColumn("place", row_number().over(largest_first))
        .filter(f"place <= {min_support}")
        .groupBy("item")
        .agg(
            expr(
                f"max(if(place = {min_support}, struct(size, basket), NULL)) AS horizon"
            ),
            expr(f"collect_list(if(place < {min_support}, basket, NULL)) AS withheld"),
        )
        .filter("horizon IS NOT NULL")
    )
    prefix = with_sizes.join(suffixes.drop("withheld"), "item").filter(
        "struct(size, basket) <= horizon"
    )

    # `first` has the lower prefix cutoff (`horizon`), so only its `withheld` baskets are uncounted.
    probes = join_dimension(
        _generate_candidate_pairs(prefix, items_per_tile),
        suffixes.selectExpr("item AS first", "withheld"),
        "first",
    ).selectExpr("first", "second", "shared", "explode_outer(withheld) AS basket")
    memberships = basket_items.selectExpr("basket", "item AS second", "true AS found")
    return (
        probes.join(memberships, ["basket", "second"], "left")
        .groupBy("first", "second")
        .agg((F.max("shared") + count("found")).alias("together"))
        .filter(f"together >= {min_support}")
        .selectExpr(
            "least(first, second) AS item_a",
            "greatest(first, second) AS item_b",
            "together",
        )
    )
