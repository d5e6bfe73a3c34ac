"""Table specifications and merge operations for tables with a unique key."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count_if,
    expr,
    octet_length,
    struct,
    when,
)

from tiffin.operators.conform import union_all
from tiffin.operators.constraints import (
    ConstraintViolation,
    Range,
    ValidationRule,
    max_length_rule,
    not_null_rules,
)
from tiffin.operators.keys import build_key_filter, prefilter_by_keys, number_rows
from tiffin.operators.merge import (
    INSERTED,
    MergeRule,
    apply_changes,
    compute_combined_changes,
    check_key_conflicts,
)
from tiffin.session import estimated_bytes, materialize_with_metrics
from tiffin.warehouse.files import FileSystemClient
from tiffin.warehouse.folders import UncommittedWrite, Manifest, VersionedDataset

IDS_PER_PARTITION = 1_000_000
DAYS_PER_PARTITION = 7

# Above this size, prefiltering by the batch's keys is cheaper than shuffling the whole table.
LARGE_TABLE_BYTES = 256_000_000

# The keys of updated and deleted rows are broadcast up to about this size in memory.
_BROADCAST_BYTES = 32_000_000
_BYTES_PER_ENTRY = 48

_IS_NEW = f"action = '{INSERTED}'"


def _is_large(df: DataFrame) -> bool:
    return estimated_bytes(df) > LARGE_TABLE_BYTES


def id_range(column: str = "id") -> str:
    """Return an id-range partition expression, which limits the data rewritten per changed row."""
    return f"{column} div {IDS_PER_PARTITION}"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """The schema, key, partitioning and constraints of a table.

    In addition to `columns`, every table has `change_seq`, the sequence number of the write that
    last changed the row. Setting `surrogate_id` adds a generated, immutable `id`. New rows are
    assigned ids ordered by `id_order` and then by the key.

    With `filed_by`, the table is also partitioned by `filed_on`, a date derived from that column
    on insert and never updated. Most changes affect recent rows, so a merge can then avoid
    rewriting older partitions.

    When an update changes a `tracked` column, the previous values are recorded so that aggregates
    can retract the row from its previous group.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    surrogate_id: bool = True
    id_order: tuple[str, ...] = ()
    partition_by: str | None = id_range()
    filed_by: str | None = None
    tracked: tuple[str, ...] = ()
    nullable: tuple[str, ...] = ()
    ranges: Mapping[str, Range] = field(default_factory=dict)
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    references: Mapping[str, TableSpec] = field(default_factory=dict)

    @property
    def stored_columns(self) -> dict[str, str]:
        """All column names and types, including generated columns."""
        id_column = {"id": "bigint"} if self.surrogate_id else {}
        date_column = {"filed_on": "date"} if self.filed_by else {}
        return {**id_column, **self.columns, "change_seq": "bigint", **date_column}

    @property
    def partition(self) -> str | None:
        """The SQL expression that computes a row's partition value."""
        if self.filed_by:
            return f"concat_ws('_', filed_on, {self.partition_by or 0})"
        return self.partition_by

    def rules(self, *columns: str) -> list[ValidationRule]:
        """Return the row-level validation rules for the given columns (all by default)."""
        names = columns or tuple(self.columns)
        return [
            *not_null_rules(*(name for name in names if name not in self.nullable)),
            *(self.ranges[name].rule(name) for name in names if name in self.ranges),
            *(
                max_length_rule(n, self.max_lengths[n])
                for n in names
                if n in self.max_lengths
            ),
        ]


class Table(VersionedDataset):
    """A table defined by a `TableSpec`. Reads return no rows before the first write."""

    def __init__(
        self,
        spark: SparkSession,
        files: FileSystemClient,
        root: str,
        spec: TableSpec,
        days_per_partition: int = DAYS_PER_PARTITION,
    ):
        path = f"{root}/{spec.layer}/{spec.name}"
        super().__init__(spark, files, path, spec.partition, sort_by=spec.key)
        self.spec = spec
        self._root = root
        self._days_per_partition = days_per_partition

    def _scan(
        self, directories: Collection[str], columns: Mapping[str, str]
    ) -> DataFrame:
        return super()._scan(directories, self.spec.stored_columns)

    @cached_property
    def former_values(self) -> Table:
        """The history table holding each row's `id` and tracked values before write `change_seq`."""
        columns = {
            name: self.spec.stored_columns[name] for name in ("id", *self.spec.tracked)
        }
        spec = TableSpec(
            "former",
            self.spec.name,
            columns,
            ("change_seq", "id"),
            False,
            partition_by=None,
        )
        return Table(self.spark, self._files, self._root, spec)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self.publish(self.current(), UncommittedWrite(self.spec.stored_columns))

    def records(self) -> DataFrame:
        """Return all rows without the generated columns."""
        return self.read().select(*self.spec.columns)

    def changed_after(self, change_seq: int) -> DataFrame:
        """Return rows inserted or updated after `change_seq`, using predicate pushdown."""
        return self.read().filter(col("change_seq") > change_seq)

    def is_large(self) -> bool:
        """Return whether the table is large enough to benefit from prefiltering before a join."""
        return _is_large(self.read())

    def candidates(
        self, keys: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Return a superset of the rows matching `keys`, prefiltered if the table is large."""
        target_df = self.read(partitions)
        return prefilter_by_keys(target_df, keys) if _is_large(target_df) else target_df

    def merge(
        self,
        batch_df: DataFrame,
        rule: MergeRule,
        number_by: Sequence[str] = (),
        at_most: int | None = None,
    ) -> None:
        """Merge a batch atomically and idempotently.

        Only partitions containing an updated or deleted row are rewritten. New rows get the
        next surrogate ids, ordered by `number_by` if given. Pass `at_most`, an upper bound on
        the batch's row count, to avoid counting the rows.
        """
        self.merge_together([(batch_df, rule)], number_by, at_most)

    def merge_together(
        self,
        batches: Sequence[tuple[DataFrame, MergeRule]],
        number_by: Sequence[str] = (),
        at_most: int | None = None,
    ) -> None:
        """Merge batches that set different columns in one write. Only the first inserts rows."""
        manifest, key = self.current(), batches[0][1].key
        changes_df = compute_combined_changes(
            self._merge_partners(manifest, batches), batches
        )
        order_by = [*(number_by or self.spec.id_order), *key]
        fragmented_partitions = manifest.scattered()
        insert_only = not manifest.partitions or all(
            rule.only_inserts for _, rule in batches
        )
        if (
            insert_only
            and not fragmented_partitions
            and (at_most is not None or not self.spec.surrogate_id)
        ):
            self._insert(manifest, changes_df, order_by, at_most)
            return

        changes_df, insert_count, affected_partitions, can_broadcast = self._inspect(
            changes_df, manifest.change_seq + 1
        )
        if not insert_count and not affected_partitions:
            return
        if not affected_partitions and not fragmented_partitions:
            self._insert(manifest, changes_df, order_by, insert_count)
            return
        new_id_count = insert_count if self.spec.surrogate_id else 0
        inserts_df = None
        if new_id_count:
            numbered_df = number_rows(
                changes_df.filter(_IS_NEW),
                order_by,
                "id",
                manifest.last_id + 1,
                new_id_count,
            )
            inserts_df = self._as_stored(numbered_df, manifest.change_seq + 1).drop(
                "action"
            )
            changes_df = changes_df.filter(f"NOT {_IS_NEW}")
        output_df = self._as_stored(changes_df, manifest.change_seq + 1)
        partitions_to_rewrite = affected_partitions | fragmented_partitions
        output_df = apply_changes(
            self.read(partitions_to_rewrite), output_df, key, can_broadcast
        )
        self.publish(
            manifest,
            self.draft(output_df, added=inserts_df),
            partitions_to_rewrite,
            new_id_count,
        )

    def _insert(
        self,
        manifest: Manifest,
        inserts_df: DataFrame,
        order_by: Sequence[str],
        at_most: int | None,
    ) -> None:
        """Append rows without rewriting existing data."""
        has_ids = self.spec.surrogate_id
        observation = Observation()
        if has_ids:
            inserts_df = number_rows(
                inserts_df, order_by, "id", manifest.last_id + 1, at_most
            )
            inserts_df = inserts_df.observe(observation, F.max("id").alias("last_id"))
        output_df = self._as_stored(inserts_df, manifest.change_seq + 1).drop("action")
        # Numbered rows are already clustered into contiguous id ranges, each spanning few partitions.
        uncommitted_write = self.draft(output_df, clustered=has_ids)
        if uncommitted_write.partitions:
            new_id_count = (
                observation.get["last_id"] - manifest.last_id if has_ids else 0
            )
            self.publish(manifest, uncommitted_write, new_ids=new_id_count)

    def _merge_partners(
        self, manifest: Manifest, batches: Sequence[tuple[DataFrame, MergeRule]]
    ) -> DataFrame:
        """Return the target rows the batches may change, with their partition and tracked values.

        For a large table, scan only the key columns first to find the partitions to read in full.
        """
        target_df, rule = self.read(), batches[0][1]
        partition_expr = f"string({self.partition_by or 0})"
        if manifest.partitions and not rule.delete_where and _is_large(target_df):
            key_filter = build_key_filter(
                target_df,
                union_all(batch_df.select(*rule.key) for batch_df, _ in batches),
            )
            partitions_df = key_filter(target_df).selectExpr(
                f"collect_set({partition_expr})"
            )
            target_df = key_filter(self.read(partitions_df.first()[0]))
        previous_values_expr = f"struct({', '.join(self.spec.tracked or rule.key)})"
        return target_df.selectExpr(
            "*", f"{partition_expr} AS _stored_in", f"{previous_values_expr} AS _former"
        )

    def _inspect(
        self, changed: DataFrame, change_seq: int
    ) -> tuple[DataFrame, int, set[str], bool]:
        """Materialize the changes and return them with the insert count, the affected partitions
        and whether the keys of updated and deleted rows are small enough to broadcast.

        Previous values are recorded before the table write, so a failure can leave extra history
        rows but never missing ones.
        """
        tracked_columns = changed.schema["_former"].dataType.names
        has_tracked_change = col("_former") != struct(*tracked_columns)
        key_bytes = octet_length(concat_ws("", *self.spec.key)) + _BYTES_PER_ENTRY
        changed, metrics = materialize_with_metrics(
            changed,
            inserted=count_if(expr(_IS_NEW)),
            moved=count_if(has_tracked_change),
            touched=collect_set("_stored_in"),
            displaced=F.sum(when(~expr(_IS_NEW), key_bytes)),
        )
        if metrics["moved"]:
            history_df = (
                changed.filter(has_tracked_change)
                .select("id", "_former.*")
                .hint("rebalance")
            )
            self.former_values.append(
                history_df.selectExpr("*", f"{change_seq}L AS change_seq")
            )
        can_broadcast = (metrics["displaced"] or 0) <= _BROADCAST_BYTES
        return changed, metrics["inserted"], set(metrics["touched"]), can_broadcast

    def _as_stored(self, changed: DataFrame, change_seq: int) -> DataFrame:
        column_exprs = {name: f"`{name}`" for name in self.spec.stored_columns}
        column_exprs["change_seq"] = str(change_seq)
        if self.spec.filed_by:
            date_expr = f"date({self.spec.filed_by})"
            partition_start_expr = f"{date_expr} - pmod(unix_date({date_expr}), {self._days_per_partition})"
            column_exprs["filed_on"] = f"coalesce(filed_on, {partition_start_expr})"
        columns = [
            f"CAST({column_exprs[name]} AS {data_type}) AS `{name}`"
            for name, data_type in self.spec.stored_columns.items()
        ]
        return changed.selectExpr(*columns, "action")

    def upsert(self, batch_df: DataFrame, sequence: Sequence[str] = ()) -> None:
        """Insert new keys and update existing ones with the latest record by `sequence`."""
        self.merge(batch_df, MergeRule(self.spec.key, tuple(sequence)))

    def insert_absent(self, batch_df: DataFrame, unique_batch: bool = False) -> None:
        """Insert rows whose key does not exist yet, leaving existing rows unchanged."""
        self.merge(
            batch_df, MergeRule(self.spec.key, update=(), unique_batch=unique_batch)
        )

    def insert_strict(self, batch_df: DataFrame) -> None:
        """Insert a batch, or reject all of it with `ConstraintViolation` on any duplicate key."""
        key = self.spec.key
        conflicts_df = check_key_conflicts(
            self.candidates(batch_df.select(*key)), batch_df, key
        ).filter("conflict")
        if not conflicts_df.isEmpty():
            raise ConstraintViolation(
                f"the batch repeats keys of {self.spec.name}", conflicts_df
            )
        self.insert_absent(batch_df, unique_batch=True)
