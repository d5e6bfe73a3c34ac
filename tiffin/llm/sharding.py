"""Shard rows with a k-d tree over their metadata, using only DataFrame operations.

Shards are roughly equal in bytes, and each covers a bounding box in the metadata space, so a
reader that filters on any dimension can prune shards. The tree is split one level at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    conv,
    expr,
    lit,
    nanvl,
    octet_length,
    rpad,
    shiftright,
    struct,
    substring,
    when,
)
from pyspark.sql.types import DatetimeType, NumericType

from tiffin.llm.frames import row_key, stored, materialize_with_metrics
from tiffin.operators.ordered import running_sum, with_running_columns

# One row per tree node is broadcast, so this limits the broadcast size.
MAX_SHARDS = 1 << 22


def _to_coordinate(df: DataFrame, col_name: str) -> Column:
    """Map a column to a monotonic double for measuring widths. Strings use their leading bytes."""
    data_type = df.schema[col_name].dataType
    if isinstance(data_type, NumericType):
        return nanvl(col(col_name).cast("double"), lit(None))
    if isinstance(data_type, DatetimeType):
        return col(col_name).cast("timestamp").cast("double")
    prefix = substring(col(col_name).cast("string").cast("binary"), 1, 6)
    return conv(rpad(F.hex(prefix), 12, "0"), 16, 10).cast("double")


def _split_level(
    points: DataFrame, widths: Sequence[Column], sort_cols: Sequence[str]
) -> DataFrame:
    """Split every node in two. A node covers `leaves` consecutive shards starting at `shard`."""
    node_stats = (
        points.groupBy("shard")
        .agg(F.sum("weight").alias("bytes"), array(*widths).alias("widths"))
        .selectExpr(
            "shard", "bytes", "array_position(widths, array_max(widths)) - 1 AS axis"
        )
    )
    split_keys = {
        f"along_{axis}": when(col("axis") == axis, col(sort_cols[axis]))
        for axis in range(len(widths))
    }
    ranked = with_running_columns(
        points.join(broadcast(node_stats), "shard").withColumns(split_keys),
        ["shard"],
        [*split_keys, *sort_cols],
        through=running_sum(col("weight")),
    )
    # Assign each row by its middle byte. An odd leaf count shifts the split off the median.
    left_leaves = shiftright("leaves", 1)
    is_right = (
        expr("(through - weight / 2) * leaves")
        >= col("bytes").cast("double") * left_leaves
    )
    child_cols = {
        "shard": col("shard") + when(is_right, left_leaves).otherwise(0),
        "leaves": when(is_right, col("leaves") - left_leaves).otherwise(left_leaves),
    }
    return stored(ranked.withColumns(child_cols).select(*points.columns))


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    size_col: str,
    tie_breaker: str,
    target_bytes: int = 1 << 30,
    shards: int | None = None,
) -> DataFrame:
    """Assign each row a `shard` and a consecutive, zero-based `slot` within that shard.

    Each node is split at the exact `size_col`-weighted median of its widest dimension, relative
    to that dimension's global range, until the leaves hold `target_bytes`, to within one row per
    level. If `shards` is given, the target is the total size divided by `shards` instead. Pass
    only ids and metadata, since all columns are shuffled at each level.

    Rows that are equal in all dimensions share a shard unless a split falls among them; they are
    then divided by `tie_breaker`, so frequent values do not skew the shards. Nulls sort first,
    a null size counts as 0, and duplicate rows each get a slot. Shards may be empty if there are
    few rows. Input columns named `shard` or `slot` are replaced.
    """
    sort_cols = {
        f"order_{i}": name for i, name in enumerate([*dimensions, tie_breaker])
    }
    spans = {
        f"at_{i}": F.max(f"at_{i}") - F.min(f"at_{i}") for i in range(len(dimensions))
    }
    points, metrics = materialize_with_metrics(
        df.select(
            struct("*").alias("row"),
            lit(0).alias("shard"),
            coalesce(col(size_col).cast("long"), lit(0)).alias("weight"),
            *(col(name).alias(alias) for alias, name in sort_cols.items()),
            *(
                _to_coordinate(df, name).alias(alias)
                for alias, name in zip(spans, dimensions)
            ),
        ),
        bytes=F.sum("weight"),
        **spans,
    )
    if shards is None:
        shards = max(1, -(-(metrics["bytes"] or 0) // target_bytes))
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"there must be 1 to {MAX_SHARDS} shards, not {shards}")

    widths = [
        coalesce(span / (metrics[name] or 1.0), lit(0.0))
        for name, span in spans.items()
    ]
    points = points.withColumn("leaves", lit(shards))
    for _ in range((shards - 1).bit_length()):
        points = _split_level(points, widths, list(sort_cols))
    ranked = with_running_columns(
        points, ["shard"], list(sort_cols), place=running_sum(lit(1))
    )
    row = (
        col("row").withField("shard", col("shard")).withField("slot", col("place") - 1)
    )
    return ranked.select(row.alias("row")).select("row.*")


def write_shards(
    docs: DataFrame,
    output_dir: str,
    dimensions: Sequence[str],
    target_bytes: int = 1 << 30,
) -> None:
    """Write documents to a new directory as one Parquet file per shard, sorted by slot.

    The tree is built on metadata, so text is shuffled only for the join with the shard
    assignments and for the write. A document's size is its text's UTF-8 byte length plus one.
    """
    metadata = docs.select(
        row_key(),
        (coalesce(octet_length("text"), lit(0)) + 1).alias("size"),
        *(col(name).alias(f"dimension_{i}") for i, name in enumerate(dimensions)),
    )
    assignments = assign_shards(
        metadata, metadata.columns[2:], "size", "row_key", target_bytes
    )
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    (
        docs.select(row_key(), struct("*").alias("row"))
        .dropDuplicates(["row_key"])
        .join(assignments, "row_key")
        .select(row.alias("row"))
        .select("row.*")
        .repartition("shard")
        .sortWithinPartitions("shard", "slot")
        .write.parquet(output_dir, partitionBy="shard")
    )
