"""DataFrame checks for table constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, inline

from tiffin.operators.keys import join_dimension


class ConstraintViolation(Exception):
    """Raised when a batch is rejected before any write. `rows` holds the violating rows."""

    def __init__(self, message: str, rows: DataFrame):
        super().__init__(message)
        self.rows = rows


@dataclass(frozen=True)
class ValidationRule:
    """A row-level check that fails with `reason` when the SQL condition `broken_if` is true."""

    reason: str
    broken_if: str


@dataclass(frozen=True)
class Range:
    """An inclusive range from `low` to `high`. Nulls never count as out of range."""

    low: int
    high: int | None = None

    def excludes(self, value: Column) -> Column:
        """Return a condition that is true when the value is out of range."""
        return (
            value < self.low
            if self.high is None
            else ~value.between(self.low, self.high)
        )

    def rule(self, expr: str) -> ValidationRule:
        """Build a rule requiring a column or SQL expression to be within the range."""
        if self.high is None:
            return ValidationRule(f"{expr} is below {self.low}", f"{expr} < {self.low}")
        return ValidationRule(
            f"{expr} is outside {self.low} to {self.high}",
            f"{expr} NOT BETWEEN {self.low} AND {self.high}",
        )


def not_null_rules(*columns: str) -> list[ValidationRule]:
    """Build a NOT NULL rule for each column."""
    return [
        ValidationRule(f"{name} has no valid value", f"{name} IS NULL")
        for name in columns
    ]


def max_length_rule(column: str, max_length: int) -> ValidationRule:
    """Build a rule limiting a string column to `max_length` characters."""
    return ValidationRule(
        f"{column} is longer than {max_length}", f"length({column}) > {max_length}"
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def first_violation(rules: Sequence[ValidationRule]) -> Column:
    """Return the reason for the first rule each row violates, or null if it violates none."""
    cases = " ".join(
        f"WHEN {rule.broken_if} THEN {_quote_sql_string(rule.reason)}" for rule in rules
    )
    return F.expr(f"CASE {cases} END" if rules else "CAST(NULL AS string)")


def count_violations(rows: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Return one row per rule with its `reason` and `violations` count, in a single pass."""
    count_exprs = ", ".join(
        f"struct({_quote_sql_string(rule.reason)} AS reason, count_if({rule.broken_if}) AS violations)"
        for rule in rules
    )
    return rows.selectExpr(f"array({count_exprs}) AS tallies").select(inline("tallies"))


def find_duplicate_keys(rows: DataFrame, key: Sequence[str], row_id: str) -> DataFrame:
    """Return duplicate keys with their `row_count` and `distinct_rows` (distinct `row_id` count)."""
    return (
        rows.groupBy(*key)
        .agg(
            count("*").alias("row_count"), count_distinct(row_id).alias("distinct_rows")
        )
        .filter("row_count > 1")
    )


def find_orphan_keys(
    children: DataFrame, parents: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Return non-null foreign keys missing from `parents`, with `child_rows` and `first_row_id`."""
    orphans = join_dimension(
        children.filter(col(key).isNotNull()), parents.select(key), key, "left_anti"
    )
    return orphans.groupBy(key).agg(
        count_distinct(row_id).alias("child_rows"), F.min(row_id).alias("first_row_id")
    )
