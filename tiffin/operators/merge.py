"""Merge semantics as DataFrame transforms: deduplication, change detection and upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, count, lit, max_by, min_by, struct

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "unchanged"


@dataclass(frozen=True)
class MergeRule:
    """Configuration for merging a batch into a table whose `key` is unique and non-null.

    The default is a plain upsert. `update=()` is insert-only, `insert=False` is update-only,
    and `keep="first"` keeps the earliest version of each key.

    Attributes:
        key: The columns that identify a row.
        sequence: The columns that order the versions of a key. If the table stores them,
            a late-arriving version never overwrites one that takes precedence. If empty,
            batch rows with the same key must be exact duplicates.
        keep: Whether to keep the last or the first version in `sequence` order.
        update: The columns to overwrite on a match, even with nulls; None for all columns
            in the batch.
        insert: Whether to insert rows with a new key.
        delete_where: SQL condition for target rows to delete when missing from the batch.
        delete_flag: A boolean column of the batch that marks the keys to delete.
        unique_batch: Whether batch keys are known to be unique, which avoids a shuffle.
    """

    key: tuple[str, ...]
    sequence: tuple[str, ...] = ()
    keep: Literal["last", "first"] = "last"
    update: tuple[str, ...] | None = None
    insert: bool = True
    delete_where: str | None = None
    delete_flag: str | None = None
    unique_batch: bool = False

    @property
    def only_inserts(self) -> bool:
        """Whether the merge never updates or deletes existing rows."""
        return self.update == () and not (self.delete_where or self.delete_flag)


def _deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in key]
    selected_row = agg_fn(struct(*value_cols), struct(*order)).alias("_winner")
    columns = [name if name in key else f"_winner.{name}" for name in rows.columns]
    return rows.groupBy(*key).agg(selected_row).select(*columns)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order`. Hot keys are pre-aggregated before the shuffle."""
    return _deduplicate_by_key(rows, key, order, max_by)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order`. Hot keys are pre-aggregated before the shuffle."""
    return _deduplicate_by_key(rows, key, order, min_by)


def deduplicate_batch(batch: DataFrame, rule: MergeRule) -> DataFrame:
    """Deduplicate a batch to one row per key according to the merge rule."""
    if rule.unique_batch:
        return batch
    if not rule.sequence:
        return batch.dropDuplicates(list(rule.key))
    deduplicate = last_per_key if rule.keep == "last" else first_per_key
    return deduplicate(batch, rule.key, rule.sequence)


def _pack_into_struct(rows: DataFrame, key: Sequence[str], name: str) -> DataFrame:
    return rows.selectExpr(*(f"`{column}`" for column in key), f"struct(*) AS {name}")


def _struct_expr(side: str, columns: Sequence[str]) -> str:
    return "struct(" + ", ".join(f"{side}.`{name}`" for name in columns) + ")"


def compute_changes(target: DataFrame, batch: DataFrame, rule: MergeRule) -> DataFrame:
    """Return the rows that merging `batch` would insert, update or delete, with their `action`.

    The result has the target's columns with post-merge values. Columns missing from the batch
    keep their existing values, and are null in inserted rows.
    """
    source_cols = [
        name
        for name in target.columns
        if name in batch.columns and name not in rule.key
    ]
    update_cols = source_cols if rule.update is None else list(rule.update)
    is_update = "false"
    if update_cols:
        in_order = "true"
        if rule.sequence and set(rule.sequence) <= set(target.columns):
            update_cols = list(dict.fromkeys([*update_cols, *rule.sequence]))
            comparison_op = ">=" if rule.keep == "last" else "<="
            in_order = f"{_struct_expr('new', rule.sequence)} {comparison_op} {_struct_expr('old', rule.sequence)}"
        is_update = f"{in_order} AND {_struct_expr('new', update_cols)} != {_struct_expr('old', update_cols)}"
    has_delete_flag = f"new.`{rule.delete_flag}`" if rule.delete_flag else "false"
    action = f"""CASE
        WHEN {has_delete_flag} THEN if(old IS NULL, NULL, '{DELETED}')
        WHEN old IS NULL THEN if({rule.insert}, '{INSERTED}', NULL)
        WHEN new IS NULL THEN if(old._deletable, '{DELETED}', NULL)
        WHEN {is_update} THEN '{UPDATED}'
    END AS action"""

    def build_merge_expr(name: str) -> str:
        if name in rule.key:
            return f"`{name}`"
        if name in update_cols:
            return f"if(new IS NULL, old.`{name}`, new.`{name}`) AS `{name}`"
        if name in source_cols:
            return f"if(old IS NULL, new.`{name}`, old.`{name}`) AS `{name}`"
        return f"old.`{name}`"

    existing = target.selectExpr("*", f"{rule.delete_where or 'false'} AS _deletable")
    joined = _pack_into_struct(deduplicate_batch(batch, rule), rule.key, "new").join(
        _pack_into_struct(existing, rule.key, "old"),
        list(rule.key),
        "full" if rule.delete_where else "left",
    )
    return joined.selectExpr(*map(build_merge_expr, target.columns), action).filter(
        "action IS NOT NULL"
    )


def compute_combined_changes(
    target: DataFrame, batches: Sequence[tuple[DataFrame, MergeRule]]
) -> DataFrame:
    """Combine `compute_changes` results for batches that share a key and set different columns.

    The first batch determines which rows exist. The rest update those rows, including new ones.
    """
    (first_batch, rule), *other_batches = batches
    changed = compute_changes(target, first_batch, rule)
    for batch, batch_rule in other_batches:
        updates = compute_changes(target, batch, replace(batch_rule, insert=True))
        joined = _pack_into_struct(changed, rule.key, "early").join(
            _pack_into_struct(updates, rule.key, "late"), list(rule.key), "full"
        )
        precedence = {
            name: ("late", "early") if name in batch.columns else ("early", "late")
            for name in changed.columns
        }
        changed = joined.filter(
            f"early IS NOT NULL OR late.action != '{INSERTED}'"
        ).selectExpr(
            *(
                f"if({preferred} IS NULL, {fallback}.`{name}`, {preferred}.`{name}`) AS `{name}`"
                for name, (preferred, fallback) in precedence.items()
            )
        )
    return changed


def apply_changes(
    target: DataFrame,
    changed: DataFrame,
    key: Sequence[str],
    broadcast_keys: bool = False,
) -> DataFrame:
    """Return the target with the output of `compute_changes` applied.

    With `broadcast_keys`, the updated and deleted keys are broadcast to avoid shuffling the target.
    """
    stale_keys = changed.filter(f"action != '{INSERTED}'").select(*key)
    stale_keys = broadcast(stale_keys) if broadcast_keys else stale_keys
    upserts = changed.filter(f"action != '{DELETED}'").select(*target.columns)
    return upserts.unionByName(target.join(stale_keys, list(key), "left_anti"))


def merge(target: DataFrame, batch: DataFrame, rule: MergeRule) -> DataFrame:
    """Return the result of merging the batch into the target."""
    return apply_changes(target, compute_changes(target, batch, rule), rule.key)


def diff_snapshots(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compare two table snapshots, returning the key, `old` and `new` structs, and `action`."""
    joined = _pack_into_struct(old, key, "old").join(
        _pack_into_struct(new.select(*old.columns), key, "new"), list(key), "full"
    )
    action = f"""CASE
        WHEN old IS NULL THEN '{INSERTED}'
        WHEN new IS NULL THEN '{DELETED}'
        WHEN old != new THEN '{UPDATED}'
        ELSE '{UNCHANGED}'
    END AS action"""
    return joined.selectExpr("*", action)


def check_key_conflicts(
    target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return `batch_rows`, `in_target` and whether an insert would `conflict`, per batch key."""
    key_counts = batch.groupBy(*key).agg(count("*").alias("batch_rows"))
    return (
        key_counts.join(
            target.select(*key, lit(True).alias("in_target")), list(key), "left"
        )
        .fillna({"in_target": False})
        .selectExpr("*", "in_target OR batch_rows > 1 AS conflict")
    )
