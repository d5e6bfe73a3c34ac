"""Sequential row numbering and key lookups that avoid single-task bottlenecks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tiffin.session import materialize, materialize_with_metrics

# monotonically_increasing_id() stores the position within a partition in its low 33 bits.
_POSITION_MASK = (1 << 33) - 1

MAX_SINGLE_TASK_ROWS = 200_000

# Keys are broadcast as 8-byte hashes, so this bounds the broadcast size regardless of key length.
MAX_BROADCAST_KEYS = 4_000_000


def sort_globally(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort rows globally by range partitioning on `order` and sorting within each partition."""
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def add_sequential_ids(rows: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Add consecutive ids to materialized rows in their existing partition order.

    Each partition numbers its rows from an offset; only one count per partition is collected.
    The input is read twice, so its partitioning and row order must be stable across reads.
    """
    num_partitions = rows.rdd.getNumPartitions()
    counts = (
        dict(rows.groupBy(spark_partition_id()).count().collect())
        if num_partitions > 1
        else {}
    )
    sizes = [counts.get(partition_id, 0) for partition_id in range(num_partitions - 1)]
    offsets = from_json(
        lit(str(list(accumulate(sizes, initial=start)))), "array<bigint>"
    )
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return rows.withColumn(name, offsets[spark_partition_id()] + position)


def number_rows(
    rows: DataFrame,
    order: Sequence[str],
    name: str,
    start: int = 1,
    at_most: int | None = None,
) -> DataFrame:
    """Assign global row numbers by `order` without shuffling a large input into one partition.

    `at_most` is a known upper bound on the row count. If it is small enough, a single task
    assigns the same numbers, which avoids sampling, materializing and counting the rows.
    """
    if at_most is not None and at_most <= MAX_SINGLE_TASK_ROWS:
        sorted_rows = rows.repartition(1).sortWithinPartitions(*order)
        return sorted_rows.withColumn(name, monotonically_increasing_id() + start)
    return add_sequential_ids(materialize(sort_globally(rows, order)), name, start)


def join_dimension(
    rows: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows with a potentially skewed join key to a dimension that has no null keys.

    Adaptive query execution splits a skewed partition only if both join inputs come directly
    from a shuffle. A dimension that was just grouped by its key would skip that shuffle; the
    null-safe condition forces one, which also lets Spark measure its size before broadcasting.
    """
    lookup = dimension.withColumnRenamed(key, "_lookup_key")
    return rows.join(lookup, expr(f"`{key}` <=> _lookup_key"), how).drop("_lookup_key")


def salted_join(
    rows: DataFrame, table: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join arbitrarily skewed rows to a table of any size by salting the join key.

    The salt is a hash of the `salt_by` column modulo the number of shuffle partitions. Rows of
    `table` are replicated only for the salts that occur with their key.
    """
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn("_salt", pmod(xxhash64(salt_by), lit(num_salts)))
    replicated = salted.select(key, "_salt").distinct().join(table, key)
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def prefilter_by_keys(
    table: DataFrame, keys: DataFrame, limit: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Prefilter a large table by `keys` so that a later join need not shuffle all of it.

    All matching rows are kept. A range filter on the first key column enables file skipping; the
    keys themselves are broadcast only if there are at most `limit` of them.
    """
    return build_key_filter(table, keys, limit)(table)


def build_key_filter(
    table: DataFrame, keys: DataFrame, limit: int = MAX_BROADCAST_KEYS
) -> Callable[[DataFrame], DataFrame]:
    """Build a reusable `prefilter_by_keys` filter for one table, materializing the keys once."""
    keys = keys.to(table.select(*keys.columns).schema.toNullable())
    leading_col, dtype = keys.dtypes[0]
    keys, metrics = materialize_with_metrics(
        keys.distinct(),
        keys=count("*"),
        low=F.min(leading_col).cast("string"),
        high=F.max(leading_col).cast("string"),
    )
    in_range = col(leading_col).between(
        lit(metrics["low"]).cast(dtype), lit(metrics["high"]).cast(dtype)
    )
    if metrics["keys"] > limit:
        return lambda rows: rows.filter(in_range)
    key_hash = xxhash64(*keys.columns)
    key_hashes = broadcast(keys.select(key_hash.alias("_digest")))
    return lambda rows: rows.filter(in_range).join(
        key_hashes, key_hash == col("_digest"), "left_semi"
    )
