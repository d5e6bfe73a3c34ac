"""Resumable loads: read past a cursor, validate, resolve keys, merge, then advance the cursor.

The data and the cursor are not written in one transaction. Every write is idempotent and the
cursor is saved last, so a load interrupted at any point can safely be rerun.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr

from tiffin.operators.batches import Batch, Cursor, Watermark, next_batch, position
from tiffin.operators.constraints import (
    ConstraintViolation,
    ValidationRule,
    first_violation,
)
from tiffin.operators.merge import MergeRule
from tiffin.session import (
    estimated_bytes,
    run_in_parallel,
    materialize,
    materialize_with_metrics,
)
from tiffin.sources.landing import Sources
from tiffin.warehouse.store import Warehouse
from tiffin.warehouse.tables import Table, TableSpec

log = logging.getLogger(__name__)

VALIDATION_COLUMNS = ("reason", "rejection")
MALFORMED_PAYLOAD_RULE = ValidationRule(
    "the payload is not a JSON object", "payload IS NULL"
)

# Size limits for broadcasting the key-to-id lookup of a `compact` dimension.
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_FILE_BYTES = 32_000_000


@dataclass(frozen=True)
class DimensionLookup:
    """Maps the business key in `column` to its `dimension` surrogate key, output as `stored_as`.

    A row whose key is missing from the dimension stays pending. If the lookup is `optional`, the
    row is written with a null foreign key in the meantime. Without `stored_as`, the key must
    exist but is not replaced. A `compact` dimension is much smaller than a typical batch, so it
    is broadcast as long as it is within the size limits.
    """

    column: str
    dimension: TableSpec
    stored_as: str | None = None
    optional: bool = False
    compact: bool = False

    @property
    def found(self) -> str:
        """Name of the temporary column that holds the surrogate key during the lookup."""
        return f"_{self.dimension.name}_id"


@dataclass(frozen=True)
class LoadSpec:
    """Defines a workflow that loads a source into a target table.

    Attributes:
        workflow: Identifies the load's cursor, quarantine table and pending store.
        source: The name of the source table.
        marks: The watermark columns that the cursor tracks.
        handler: Transforms source rows into any number of target rows with business keys. It may
            flag rows for quarantine with `validate_rows`; `VALIDATION_COLUMNS` names are reserved.
        target: The table to merge into.
        rule: The merge strategy.
        links: The dimension lookups that replace business keys with surrogate keys.
    """

    workflow: str
    source: str
    marks: Sequence[Watermark]
    handler: Callable[[DataFrame], DataFrame]
    target: TableSpec
    rule: MergeRule
    links: tuple[DimensionLookup, ...] = ()


@dataclass(frozen=True)
class LoadOptions:
    """Batch size and error handling options for loads.

    Attributes:
        limit: The number of distinct source rows to read per run, as one value for all sources
            or a mapping by source. Defaults to all new rows.
        on_invalid: Quarantine invalid rows, or fail the whole batch before writing.
        on_unresolved: Hold rows with an unresolved key for retry on the next run, or drop them.
    """

    limit: int | Mapping[str, int] | None = None
    on_invalid: Literal["quarantine", "fail"] = "quarantine"
    on_unresolved: Literal["hold", "drop"] = "hold"

    def limit_for(self, source: str) -> int | None:
        """Return the batch size for a source, or None if unlimited."""
        return self.limit.get(source) if isinstance(self.limit, Mapping) else self.limit


DEFAULT_OPTIONS = LoadOptions()


def validate_rows(
    rows: DataFrame, rules: Sequence[ValidationRule], row_id: str, record: str
) -> DataFrame:
    """Add `VALIDATION_COLUMNS`: each row's first rule violation and its quarantine entry.

    Both are null for a valid row. `row_id` and `record` are SQL expressions for the id and the
    raw text of the source row. A `line_no` column, if present, identifies the array element.
    """
    line_no = "line_no" if "line_no" in rows.columns else "0"
    entry_expr = (
        f"struct({row_id} AS row_id, {line_no} AS line_no, reason, {record} AS record)"
    )
    return rows.withColumn("reason", first_violation(rules)).selectExpr(
        "*", f"if(reason IS NULL, NULL, {entry_expr}) AS rejection"
    )


def get_valid_rows(rows: DataFrame) -> DataFrame:
    """Return the rows that passed `validate_rows`, or all rows if they were not validated."""
    if "rejection" not in rows.columns:
        return rows
    return rows.filter("reason IS NULL").drop(*VALIDATION_COLUMNS)


def get_quarantine_entries(rows: DataFrame) -> DataFrame:
    """Return the quarantine entries of the rows that failed `validate_rows`."""
    return rows.filter("reason IS NOT NULL").select("rejection.*")


def _fits_broadcast(table: Table) -> bool:
    return (
        not table.spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
        and table.current().last_id <= MAX_BROADCAST_ROWS
        and estimated_bytes(table.read()) <= MAX_BROADCAST_FILE_BYTES
    )


def resolve_links(
    warehouse: Warehouse,
    load: LoadSpec,
    rows: DataFrame,
    arriving: DataFrame | None = None,
) -> DataFrame:
    """Look up surrogate keys and list each row's unmatched dimensions in `waiting_for`.

    `arriving` holds keys that the same write is about to insert into the load's own target.
    """
    tables = [warehouse.table(lookup.dimension) for lookup in load.links]
    should_prune = not warehouse.table(load.target).is_empty() and any(
        t.is_large() for t in tables
    )
    # Pruning each dimension rereads the rows, so materialize them to parse only once.
    resolved_df = rows = materialize(rows) if should_prune else rows
    for lookup, table in zip(load.links, tables):
        (key,) = lookup.dimension.key
        keys_df = rows.selectExpr(f"{lookup.column} AS {key}")
        dim_df = table.candidates(keys_df) if should_prune else table.read()
        if arriving is not None and lookup.dimension is load.target:
            dim_df = (
                dim_df.select(key)
                .union(arriving)
                .distinct()
                .selectExpr("*", "0L AS id")
            )
        ids_df = dim_df.selectExpr(f"{key} AS {lookup.column}", f"id AS {lookup.found}")
        ids_df = (
            broadcast(ids_df) if lookup.compact and _fits_broadcast(table) else ids_df
        )
        resolved_df = resolved_df.join(ids_df, lookup.column, "left")
    unmatched_sql = ", ".join(
        f"if({lookup.column} IS NOT NULL AND {lookup.found} IS NULL, '{lookup.dimension.name}', NULL)"
        for lookup in load.links
    )
    return resolved_df.selectExpr(
        "*", f"concat_ws(',', {unmatched_sql or 'NULL'}) AS waiting_for"
    )


def _apply_surrogate_keys(
    rows: DataFrame, links: Sequence[DimensionLookup]
) -> DataFrame:
    """Replace business keys with surrogate keys, dropping rows that fail a required lookup."""
    for lookup in links:
        if not lookup.optional:
            rows = rows.filter(f"{lookup.found} IS NOT NULL")
        if lookup.stored_as:
            rows = rows.drop(lookup.column).withColumnRenamed(
                lookup.found, lookup.stored_as
            )
    return rows


def _build_candidate_rows(
    load: LoadSpec, batch: DataFrame, pending_df: DataFrame | None
) -> DataFrame:
    """Union the handler's output, with validation columns, and pending rows flagged `_retried`."""
    rows = load.handler(batch)
    if "rejection" not in rows.columns:
        rows = validate_rows(rows, [], row_id="0L", record="''")
    rows = rows.selectExpr("*", "false AS _retried")
    if pending_df is None:
        return rows
    pending_df = pending_df.drop("waiting_for").selectExpr("*", "true AS _retried")
    return rows.unionByName(pending_df, allowMissingColumns=True)


class _ValidatedBatch:
    """A load's new and pending rows, parsed and resolved once, then split by destination."""

    def __init__(
        self,
        warehouse: Warehouse,
        load: LoadSpec,
        batch: DataFrame,
        options: LoadOptions,
        arriving: DataFrame | None,
    ):
        self._pending = warehouse.pending(load.workflow)
        self._quarantine = warehouse.quarantine(load.workflow)
        self._holding = options.on_unresolved == "hold"
        pending_df = None if self._pending.is_empty() else self._pending.read()
        rows, self._seen = materialize_with_metrics(
            resolve_links(
                warehouse,
                load,
                _build_candidate_rows(load, batch, pending_df),
                arriving,
            ),
            rows=count("*"),
            invalid=expr("count(reason)"),
            unresolved=expr(
                "count_if(reason IS NULL AND NOT _retried AND waiting_for != '')"
            ),
            released=expr("count_if(_retried AND waiting_for = '')"),
        )
        log.info("%s: %s", load.workflow, self._seen)
        self.size = self._seen["rows"]
        self._rejections = get_quarantine_entries(rows)
        if self._seen["invalid"] and options.on_invalid == "fail":
            raise ConstraintViolation(
                f"{load.workflow}: some rows are invalid", self._rejections
            )

        valid_df = get_valid_rows(rows)
        temp_cols = ["_retried", *(lookup.found for lookup in load.links)]
        unresolved_df = valid_df.filter(
            f"waiting_for != '' AND (_retried OR {self._holding})"
        )
        self._waiting = unresolved_df.drop(*temp_cols)
        self._held = pending_df
        self.storable = _apply_surrogate_keys(
            valid_df.drop("_retried", "waiting_for"), load.links
        )
        # After an interrupted run, a row can be in both the pending store and the batch.
        self.rule = (
            load.rule if pending_df is None else replace(load.rule, unique_batch=False)
        )

    def side_writes(self) -> Iterator[Callable[[], None]]:
        """Yield the quarantine and pending writes that can run in parallel with the merge."""
        if self._seen["invalid"]:
            yield partial(self._quarantine.insert_absent, self._rejections)
        if self._seen["unresolved"] and self._holding and not self._seen["released"]:
            unresolved_df = self._waiting.distinct()
            new_df = (
                unresolved_df
                if self._held is None
                else unresolved_df.subtract(self._held)
            )
            yield partial(self._pending.append, new_df)

    def release(self) -> None:
        """Remove resolved rows from the pending store after they are merged into the target."""
        if self._seen["released"]:
            base = self._pending.current()
            uncommitted = self._pending.draft(self._waiting.distinct())
            self._pending.publish(base, uncommitted, replace=base.partitions)


def apply_batches(
    warehouse: Warehouse,
    batches: Sequence[tuple[LoadSpec, DataFrame]],
    options: LoadOptions = DEFAULT_OPTIONS,
) -> None:
    """Write batches of source rows and retry each workflow's pending rows.

    Different tables are written in parallel. Loads with the same target share a single write, in
    which the first load may insert rows and the others update additional columns.
    """

    def write_target(batches: Sequence[tuple[LoadSpec, DataFrame]]) -> None:
        target = warehouse.table(batches[0][0].target)
        validated = []
        for load, rows in batches:
            incoming_keys_df = (
                validated[0].storable.select(*target.spec.key) if validated else None
            )
            validated.append(
                _ValidatedBatch(warehouse, load, rows, options, incoming_keys_df)
            )
        merge_inputs = [(batch.storable, batch.rule) for batch in validated]
        merge = partial(target.merge_together, merge_inputs, at_most=validated[0].size)
        run_in_parallel(
            warehouse.spark,
            [merge, *(w for batch in validated for w in batch.side_writes())],
        )
        run_in_parallel(warehouse.spark, [batch.release for batch in validated])

    by_target = defaultdict(list)
    for load, rows in batches:
        by_target[load.target].append((load, rows))
    run_in_parallel(
        warehouse.spark, [partial(write_target, group) for group in by_target.values()]
    )


def apply_batch(
    warehouse: Warehouse,
    load: LoadSpec,
    batch: DataFrame,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> None:
    """Write one batch of source rows and retry the workflow's pending rows."""
    apply_batches(warehouse, [(load, batch)], options)


def _place(load: LoadSpec, cursor: Cursor) -> tuple:
    """Return a grouping key for a load's read position in its source.

    If the load has a single watermark, the saved position overrides its start value.
    """
    watermarks = load.marks
    if len(watermarks) == 1:
        watermarks = [replace(watermarks[0], start=position(watermarks[0], cursor))]
    return load.source, *watermarks, repr(cursor)


def read_next_batches(
    warehouse: Warehouse,
    loads: Collection[LoadSpec],
    sources: Sources,
    options: LoadOptions,
    shared_transform: Callable[[str, DataFrame], DataFrame] | None = None,
) -> dict[str, Batch]:
    """Read each workflow's next batch. Workflows at the same source position share a batch.

    If `shared_transform` is given, a shared batch is read only once and materialized as
    `shared_transform(source, rows)`.
    """

    def read_batch(load: LoadSpec, *other_loads: LoadSpec) -> Batch:
        cursor = warehouse.cursors.get(load.workflow)
        limit = options.limit_for(load.source)
        batch = next_batch(sources[load.source], load.marks, cursor, limit)
        if shared_transform and other_loads and batch.size:
            return replace(
                batch, rows=materialize(shared_transform(load.source, batch.rows))
            )
        return batch

    by_position = defaultdict(list)
    for load in loads:
        by_position[_place(load, warehouse.cursors.get(load.workflow))].append(load)
    groups = by_position.values()
    results = run_in_parallel(
        warehouse.spark, [partial(read_batch, *group) for group in groups]
    )
    batches = {
        load.workflow: batch for group, batch in zip(groups, results) for load in group
    }
    return {load.workflow: batches[load.workflow] for load in loads}


def write_batches(
    warehouse: Warehouse,
    loads: Iterable[LoadSpec],
    batches: Mapping[str, Batch],
    options: LoadOptions,
) -> None:
    """Apply independent loads' batches in parallel, skipping loads with no new or pending rows."""
    batches_to_apply = [
        (load, batches[load.workflow].rows)
        for load in loads
        if batches[load.workflow].size
        or not warehouse.pending(load.workflow).is_empty()
    ]
    apply_batches(warehouse, batches_to_apply, options)


def commit_batches(
    warehouse: Warehouse, batches: Mapping[str, Batch], **other_cursors: Cursor
) -> dict[str, int]:
    """Atomically save the cursors of written batches and return the batch size per workflow."""
    cursors = {workflow: batch.cursor for workflow, batch in batches.items()}
    warehouse.cursors.save(cursors | other_cursors)
    return {workflow: batch.size for workflow, batch in batches.items()}


def run_loads(
    warehouse: Warehouse,
    loads: Sequence[LoadSpec],
    sources: Sources,
    options: LoadOptions = DEFAULT_OPTIONS,
    batches: Mapping[str, Batch] | None = None,
) -> dict[str, int]:
    """Run independent loads once and return the number of source rows read per workflow.

    Pass `batches` to reuse the result of an earlier `read_next_batches` call.
    """
    batches = batches or read_next_batches(warehouse, loads, sources, options)
    write_batches(warehouse, loads, batches, options)
    return commit_batches(warehouse, batches)


def run_in_batches(
    run: Callable[..., Mapping[str, int]], batch_size: int | None
) -> None:
    """Call `run(options=...)` until no new rows remain, or just once if `batch_size` is unset."""
    while any(run(options=LoadOptions(limit=batch_size)).values()) and batch_size:
        pass


def run_until_caught_up(
    warehouse: Warehouse,
    loads: Sequence[LoadSpec],
    sources: Sources,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> int:
    """Repeat `run_loads` until it reads no new rows and return the number of non-empty runs."""
    run_count = 0
    while any(run_loads(warehouse, loads, sources, options).values()):
        run_count += 1
    return run_count
