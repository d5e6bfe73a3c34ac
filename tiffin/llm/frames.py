"""Shared DataFrame helpers for the corpus operators: materialization, row keys and filtering."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tiffin.session import configure_session, scratch_path

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Intermediate tables hold mostly hashes and text, which do not benefit from dictionary encoding.
_FAST_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}

# A broadcast hash table of this many integer-keyed rows takes about 64 MB per process.
_MAX_BROADCAST_ROWS = 1_000_000

# Per-session stack of previous shuffle cleanup settings, restored as concurrent writes finish.
_active_writes: dict[SparkSession, list[str]] = {}
_active_writes_lock = threading.Lock()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    with _active_writes_lock:
        _active_writes.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _active_writes_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, _active_writes[spark].pop())
            if not _active_writes[spark]:
                del _active_writes[spark]


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet in the shared scratch directory and read it back.

    The table survives executor loss and gives the planner an accurate size for broadcast
    decisions. Upstream shuffle files are no longer needed, so Spark removes them immediately.
    """
    spark = configure_session(rows.sparkSession)
    path = scratch_path(spark, "corpus")
    with _shuffle_cleanup_enabled(spark):
        rows.write.options(**_FAST_COMPRESSION_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute small aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return stored(rows.observe(observation, *metric_cols)), observation.get


def materialize_with_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize `rows` and count those that match a SQL condition."""
    table, metrics = materialize_with_metrics(rows, matches=count_if(expr(condition)))
    return table, metrics["matches"]


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Broadcast narrow `rows` if `count` is small, to avoid shuffling the other side of a join."""
    return broadcast(rows) if count <= _MAX_BROADCAST_ROWS else rows


def row_key() -> Column:
    """Build a key that sorts by ID (nulls last) and distinguishes duplicate IDs by text hash."""
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    ).alias("row_key")


def seniority() -> Column:
    """Build a unique sort key from the row key and a tiebreaker for duplicate rows.

    The tiebreaker is nondeterministic, so materialize the column before relying on it.
    """
    return struct(row_key(), monotonically_increasing_id().alias("serial")).alias(
        "seniority"
    )


def sanitize_text(name: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD in the named column."""
    return make_valid_utf8(coalesce(col(name), lit("")))


def filter_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter `docs` using one decision (`row_key`, `kept`) per row, preserving all columns.

    Duplicate rows share a key; if only some are marked as kept, exactly one is retained. Only keys
    with a dropped row are joined, so the text is not shuffled when there are few such keys.
    """
    dropped_keys, partially_kept_count = materialize_with_count(
        decisions.groupBy("row_key")
        .agg(bool_and("kept").alias("all_stay"), bool_or("kept").alias("one_stays"))
        .filter("NOT all_stay"),
        "one_stays",
    )
    keyed_docs = docs.select(row_key(), struct("*").alias("row"))
    filtered_docs = keyed_docs.join(dropped_keys, "row_key", "left_anti")
    if partially_kept_count:
        duplicates = keyed_docs.join(
            dropped_keys.filter("one_stays"), "row_key", "left_semi"
        )
        filtered_docs = filtered_docs.unionByName(
            duplicates.dropDuplicates(["row_key"])
        )
    return filtered_docs.select("row.*")
