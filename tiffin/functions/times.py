"""Arithmetic on timezone-naive (TIMESTAMP_NTZ) timestamps.

Spark's `date_trunc`, `date_format` and `timestampdiff` convert through the session time zone,
which shifts times that fall into a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    dayofmonth,
    expr,
    extract,
    hour,
    lit,
    make_dt_interval,
    month,
    second,
    substring_index,
    trunc,
    unix_date,
    year,
)

# Sentinel end date for a dimension row that is still current.
OPEN_END_DATE = datetime(2099, 12, 31)


def timestamp(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(' ')}'")


def is_before(ts_col: str, cutoff: datetime) -> Column:
    """Check whether a timestamp column is strictly before `cutoff`."""
    return col(ts_col) < timestamp(cutoff)


def truncate_to_seconds(ts: Column) -> Column:
    """Truncate a timestamp to whole seconds."""
    fraction = extract(lit("SECOND"), ts) - second(ts)
    return ts - make_dt_interval(secs=fraction)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, truncated toward zero."""
    return (end - start).cast("bigint")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the minutes from `start` to `end`, including the fractional part."""
    return (end - start).cast("decimal(20,6)").cast("double") / 60


def epoch_hour(ts: Column) -> Column:
    """Return the hours from the Unix epoch to `ts`, rounded down."""
    return unix_date(ts.cast("date")).cast("bigint") * 24 + hour(ts)


def month_start(ts: Column) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return trunc(ts.cast("date"), "month")


def calendar_parts(ts: Column) -> list[Column]:
    """Split a timestamp into `year`, `month`, `day`, `date` and `time` (HH:mm:ss) columns."""
    time_of_day = substring_index(ts.cast("string"), " ", -1)
    return [
        year(ts).try_cast("smallint").alias("year"),
        month(ts).cast("smallint").alias("month"),
        dayofmonth(ts).cast("smallint").alias("day"),
        ts.cast("date").alias("date"),
        substring_index(time_of_day, ".", 1).alias("time"),
    ]


def midnight(day: date) -> datetime:
    """Return midnight at the start of `day`."""
    return datetime.combine(day, time.min)


def lookback_start(run_date: date, days: int) -> datetime:
    """Return midnight `days` days before the run date."""
    return midnight(run_date - timedelta(days=days))
