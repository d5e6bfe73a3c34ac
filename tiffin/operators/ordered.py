"""Skew-resistant window functions over ordered groups of any size.

A window partitioned by key sends all rows for that key to one task. This module instead range
partitions rows by (key, order) into evenly sized slices. Windows run within each slice, and state
is carried across slice boundaries by a table with at most two rows per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tiffin.session import materialize


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function split into within-slice and cross-slice steps.

    Attributes:
        inside: Computes the local value from rows in the same slice.
        summary: Aggregates the state a slice passes to other slices, given the ordering column.
        carried: Computes a slice's carry-over value from the summaries of its group's slices.
        combine: Combines the `inside` and `carried` results into the final value.
    """

    inside: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carried: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _frame_through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _frame_before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def running_sum(value: Column) -> SlicedWindowFunction:
    """Compute the group's cumulative sum of a non-null value, including the current row."""
    return SlicedWindowFunction(
        inside=lambda window: F.sum(value).over(_frame_through_current_row(window)),
        summary=lambda order: F.sum(value),
        carried=lambda summary, window: F.sum(summary).over(
            _frame_before_current_row(window)
        ),
        combine=lambda local, carried: local + coalesce(carried, lit(0)),
    )


def last_non_null(value: Column) -> SlicedWindowFunction:
    """Forward-fill with the group's last non-null value up to and including the current row."""
    return SlicedWindowFunction(
        inside=lambda window: last(value, True).over(
            _frame_through_current_row(window)
        ),
        summary=lambda order: max_by(value, when(value.isNotNull(), order)),
        carried=lambda summary, window: last(summary, True).over(
            _frame_before_current_row(window)
        ),
        combine=coalesce,
    )


def _adjacent_value(
    value: Column, offset_fn: Callable[..., Column], boundary_agg: Callable[..., Column]
) -> SlicedWindowFunction:
    value_struct = struct(value.alias("value"))
    return SlicedWindowFunction(
        inside=lambda window: offset_fn(value_struct).over(window),
        summary=lambda order: boundary_agg(value_struct, order),
        carried=lambda summary, window: offset_fn(summary).over(window),
        combine=lambda local, carried: coalesce(local, carried)["value"],
    )


def lag_value(value: Column) -> SlicedWindowFunction:
    """Get the value from the previous row in the group, or null for the first row."""
    return _adjacent_value(value, lag, max_by)


def lead_value(value: Column) -> SlicedWindowFunction:
    """Get the value from the next row in the group, or null for the last row."""
    return _adjacent_value(value, lead, min_by)


def with_running_columns(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    **columns: SlicedWindowFunction,
) -> DataFrame:
    """Add window function columns computed per `key` in ascending `order`."""
    sliced = materialize(
        rows.repartitionByRange(*key, *order).withColumn("_slice", spark_partition_id())
    ).withColumn("_group", struct(*key))
    join_keys = ["_slice", "_group"]

    # Only the first and last groups in a slice can span multiple slices.
    boundary_groups = (
        sliced.groupBy("_slice")
        .agg(array(F.min("_group"), F.max("_group")).alias("_ends"))
        .select("_slice", explode("_ends").alias("_group"))
    )
    cross_slice_window = Window.partitionBy("_group").orderBy("_slice")
    carried_values = (
        sliced.join(broadcast(boundary_groups), join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(
            *(
                spec.summary(struct(*order)).alias(name)
                for name, spec in columns.items()
            )
        )
        .select(
            *join_keys,
            *(
                spec.carried(col(name), cross_slice_window).alias(f"_carried_{name}")
                for name, spec in columns.items()
            ),
        )
    )
    local_window = Window.partitionBy("_slice", *key).orderBy(*order)
    return sliced.join(broadcast(carried_values), join_keys, "left").select(
        *rows.columns,
        *(
            spec.combine(spec.inside(local_window), col(f"_carried_{name}")).alias(name)
            for name, spec in columns.items()
        ),
    )


def filter_value_changes(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Keep each group's first row and every row whose `value_col` differs from the previous row."""
    value_struct = struct(value_col)
    lagged = with_running_columns(rows, key, order, _before=lag_value(value_struct))
    return lagged.filter(~value_struct.eqNullSafe(col("_before"))).drop("_before")


def as_of_join(
    rows: DataFrame, history: DataFrame, key: Sequence[str], at: str, since: str
) -> DataFrame:
    """Join each row to the latest history row for its key with `since` at or before `at`.

    The remaining history columns are added, and are null if there is no match. Both sides are
    unioned into one timeline, which avoids joining each row to every version of its key.
    """
    value_cols = [name for name in history.columns if name not in (*key, since)]
    versions = history.filter(col(since).isNotNull()).select(
        *key, col(since).alias("_at"), struct(*value_cols).alias("_version")
    )
    # The hash spreads rows with the same key and time across slices; versions have a null hash
    # and sort first.
    probes = rows.select(
        *key,
        col(at).alias("_at"),
        xxhash64("*").alias("_hash"),
        struct("*").alias("_row"),
    )
    timeline = with_running_columns(
        versions.unionByName(probes, allowMissingColumns=True),
        key,
        ["_at", "_hash"],
        _in_force=last_non_null(col("_version")),
    )
    return timeline.filter("_row IS NOT NULL").select("_row.*", "_in_force.*")
