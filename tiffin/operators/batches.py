"""Select the next incremental batch from a growing source, based on its load cursor."""

from __future__ import annotations

import operator
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from tiffin.functions.times import timestamp
from tiffin.operators.keys import number_rows

# Default watermarks for a workflow with no stored cursor.
INITIAL_ID_WATERMARK = -1
INITIAL_TIME_WATERMARK = datetime(2022, 1, 1)

# Maximum size of a single-task top-N query; larger row counts are ranked in parallel.
_MAX_TOP_ROWS = 1_000_000

# Number of backlog range partitions used to narrow the cutoff search for a large batch.
_NUM_RANGE_BUCKETS = 32

# A workflow's read position: a JSON object of settings such as `last_loaded_id`.
Cursor = Mapping[str, Any]


@dataclass(frozen=True)
class IdWatermark:
    """A high-water mark on an integer column. `start=None` means no initial lower bound."""

    column: str = "id"
    start: int | None = INITIAL_ID_WATERMARK

    setting = "last_loaded_id"
    literal = staticmethod(lit)
    encode = staticmethod(int)

    def stored(self, cursor: Cursor) -> int | None:
        """Return the cursor's watermark, or None if it is missing or not a valid 64-bit number."""
        text = str(cursor.get(self.setting))
        if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
            return None
        number = int(Decimal(text))
        return number if -(2**63) <= number < 2**63 else None


@dataclass(frozen=True)
class TimestampWatermark:
    """A high-water mark on a timestamp column. `start=None` means no initial lower bound."""

    column: str = "update_ts"
    start: datetime | None = INITIAL_TIME_WATERMARK

    setting = "last_loaded_ts"
    literal = staticmethod(timestamp)
    encode = staticmethod(datetime.isoformat)

    def stored(self, cursor: Cursor) -> datetime | None:
        """Return the cursor's watermark, or None if it is missing or not a valid timestamp."""
        text = str(cursor.get(self.setting))
        if not re.fullmatch(r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?", text):
            return None
        try:
            return datetime.fromisoformat(text)
        except ValueError:
            return None


Watermark = IdWatermark | TimestampWatermark


@dataclass(frozen=True)
class Batch:
    """Unread source rows, their count, and the cursor to commit once they are written."""

    rows: DataFrame
    size: int
    cursor: Cursor


def position(mark: Watermark, cursor: Cursor) -> int | datetime | None:
    """Return the stored watermark value, falling back to its start value."""
    stored = mark.stored(cursor)
    return mark.start if stored is None else stored


def filter_after_cursor(
    source: DataFrame, marks: Sequence[Watermark], cursor: Cursor
) -> DataFrame:
    """Return rows strictly after the cursor, using a filter that supports predicate pushdown.

    With multiple watermarks, a row is unread if it exceeds any watermark and every start value.
    Tracking both update time and arrival order captures late-arriving rows and rows that tie
    with the cursor.
    """
    predicates = []
    for mark in marks:
        current_value = position(mark, cursor)
        if current_value is not None:
            predicates.append(col(mark.column) > mark.literal(current_value))
        if len(marks) > 1 and mark.start is not None:
            source = source.filter(
                col(mark.column) > mark.literal(min(mark.start, current_value))
            )
    return source.filter(reduce(operator.or_, predicates)) if predicates else source


def _find_cutoff_value(rows: DataFrame, limit: int) -> int | datetime | None:
    """Return the first column of the `limit`th distinct row, or None if there are fewer rows.

    Duplicates are rare, so only the earliest rows are deduplicated, not the whole backlog.
    """
    order, fetch_size = rows.columns, 2 * limit
    while fetch_size <= _MAX_TOP_ROWS:
        row_counts = rows.orderBy(*order).limit(fetch_size).groupBy(*order).count()
        earliest = row_counts.orderBy(*order).limit(limit)
        cutoff, distinct_count, fetched_count = earliest.agg(
            F.max(order[0]), count("*"), F.sum("count")
        ).first()
        if distinct_count == limit or fetched_count != fetch_size:
            return cutoff if distinct_count == limit else None
        fetch_size *= 4
    cutoff_row = (
        number_rows(rows.distinct(), order, "_place")
        .filter(col("_place") == limit)
        .first()
    )
    return cutoff_row[0] if cutoff_row else None


def _find_cutoff_range(
    rows: DataFrame, mark: Watermark, limit: int
) -> tuple[DataFrame, int]:
    """Return the range partition containing the `limit`th distinct row, and that row's rank in it.

    Only one count per range is collected. With fewer than `limit` distinct rows, the range is empty.
    """
    range_stats = (
        rows.repartitionByRange(_NUM_RANGE_BUCKETS, mark.column)
        .distinct()
        .groupBy(spark_partition_id())
        .agg(F.min(mark.column), F.max(mark.column), count("*"))
    )
    for _, low, high, row_count in sorted(range_stats.collect()):
        if limit <= row_count:
            bounds = mark.literal(low), mark.literal(high)
            return rows.filter(col(mark.column).between(*bounds)), limit
        limit -= row_count
    return rows.limit(0), 1


def select_batch_rows(
    source: DataFrame,
    marks: Sequence[Watermark],
    cursor: Cursor,
    limit: int | None,
    identity: Sequence[str] = (),
) -> DataFrame:
    """Return all unread rows, or the first `limit` by the last watermark, including ties.

    Rows with the same values in that watermark column and the `identity` columns are duplicates
    and count once. Rows that are unread only according to another watermark are always included,
    because the cursor is about to advance past them.
    """
    rows = filter_after_cursor(source, marks, cursor)
    mark = marks[-1]
    if limit is not None and limit < 1:
        raise ValueError("a batch must take at least one row")
    sort_keys = rows.select(mark.column, *identity)
    if limit and 2 * limit > _MAX_TOP_ROWS:
        sort_keys, limit = _find_cutoff_range(
            sort_keys.dropna(subset=mark.column), mark, limit
        )
    cutoff = limit and _find_cutoff_value(sort_keys, limit)
    if cutoff is None:
        return rows
    current_value = position(mark, cursor)
    cutoff = cutoff if current_value is None else max(cutoff, current_value)
    return rows.filter(col(mark.column) <= mark.literal(cutoff))


def next_batch(
    source: DataFrame,
    marks: Sequence[Watermark],
    cursor: Cursor,
    limit: int | None = None,
) -> Batch:
    """Build the next batch with `select_batch_rows`. The last watermark should track arrival order.

    The batch's upper bounds are fixed here, so rows that arrive later go into the next batch and
    the new cursor cannot skip an unwritten row.
    """
    rows = select_batch_rows(source, marks, cursor, limit)
    arrival_mark = marks[-1]
    max_exprs = [F.max(mark.column) for mark in marks]
    row_count, min_arrival, *max_values = rows.agg(
        count("*"), F.min(arrival_mark.column), *max_exprs
    ).first()
    if row_count == 0:
        return Batch(rows.limit(0), 0, cursor)
    # Parquet scans cannot skip data on timestamp_ntz filters; this bound prunes already loaded rows.
    rows = rows.filter(col(arrival_mark.column) >= arrival_mark.literal(min_arrival))
    next_cursor = dict(cursor)
    for mark, max_value in zip(marks, max_values):
        rows = rows.filter(col(mark.column) <= mark.literal(max_value))
        current_value = position(mark, cursor)
        next_cursor[mark.setting] = mark.encode(
            max_value if current_value is None else max(current_value, max_value)
        )
    return Batch(rows, row_count, next_cursor)
