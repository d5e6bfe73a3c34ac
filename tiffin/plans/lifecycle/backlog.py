"""Process a large backlog in configurable batches and log metrics for each run."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tiffin.operators.batches import INITIAL_ID_WATERMARK, Batch, filter_after_cursor
from tiffin.operators.conform import union_all
from tiffin.plans.lifecycle.cycle import layer_batches
from tiffin.plans.model import loads
from tiffin.plans.staging.loads import STAGING_LOADS
from tiffin.session import run_in_parallel
from tiffin.sources.landing import LandingZone, Sources, filter_sources
from tiffin.warehouse.loader import LoadSpec, LoadOptions, commit_batches, write_batches
from tiffin.warehouse.store import Warehouse
from tiffin.warehouse.tables import Table, TableSpec

# The model table used to track each source's progress in the run log.
_MODEL_TABLES = {
    load.source: load.target
    for load in (
        loads.USERS,
        loads.RESTAURANTS,
        loads.ORDERS,
        loads.SALES,
        loads.COURIERS,
        loads.DELIVERIES,
    )
}

_LOG_SCHEMA = (
    "run_no int, source_table string, rows_taken bigint, last_position bigint, "
    "staged_rows bigint, model_rows bigint"
)


def _make_row_counter(table: Table) -> Callable[[], int]:
    """Return a callable that gives the table's row count, assuming only loads write to it.

    Loads never delete rows and assign consecutive ids, so a table with surrogate ids only needs
    to be counted once.
    """

    def count_rows() -> int:
        return 0 if table.is_empty() else table.read().count()

    if not table.spec.surrogate_id:
        return count_rows
    unused_id_count = table.current().last_id - count_rows()
    return lambda: table.current().last_id - unused_id_count


def _collect_batch_metrics(
    batches: Mapping[str, Batch], row_counters: Mapping[TableSpec, Callable[[], int]]
) -> Iterator[tuple]:
    """Yield the source, distinct row count, last position and table sizes per non-empty batch."""
    active_loads = [load for load in STAGING_LOADS if batches[load.workflow].size]
    if not active_loads:
        return
    positions_df = union_all(
        batches[load.workflow].rows.selectExpr(
            f"{i} AS load_no", f"{load.marks[-1].column} AS at"
        )
        for i, load in enumerate(active_loads)
    )
    metrics_df = positions_df.groupBy("load_no").agg(count_distinct("at"), F.max("at"))
    metrics_by_load = {i: metrics for i, *metrics in metrics_df.collect()}
    for i, load in enumerate(active_loads):
        # A batch ends up empty if all of its rows have a null watermark value.
        rows_taken, last_position = metrics_by_load.get(i, (0, None))
        model_table = _MODEL_TABLES.get(load.source)
        model_rows = model_table and row_counters[model_table]()
        yield load.source, rows_taken, last_position, row_counters[
            load.target
        ](), model_rows


def load_backlog(
    warehouse: Warehouse, sources: Sources, batch_sizes: Mapping[str, int] | None = None
) -> DataFrame:
    """Load staging and the model in batches, in arrival order, until the backlog is empty.

    A source without a batch size is loaded in one batch. Every run saves its cursors, so an
    interrupted catch-up can resume. Returns one log row per run and source that had rows.
    """
    spark = warehouse.spark
    options = LoadOptions(limit=batch_sizes)
    log = []
    # Restrict the model to the same events as staging to keep the two layers in sync.
    sources = filter_sources(sources, bonus_outbox=col("id") > INITIAL_ID_WATERMARK)
    logged_tables = [*(load.target for load in STAGING_LOADS), *_MODEL_TABLES.values()]
    row_counters = {
        spec: _make_row_counter(warehouse.table(spec)) for spec in logged_tables
    }
    for run_no in count(1):
        staging_batches, model_batches = layer_batches(warehouse, sources, options)
        # The first run always executes, to complete any interrupted run. After that, only new
        # rows can unblock pending ones.
        if run_no > 1 and not any(
            batch.size for batch in (staging_batches | model_batches).values()
        ):
            return spark.createDataFrame(log, _LOG_SCHEMA)
        write_batches(warehouse, STAGING_LOADS, staging_batches, options)
        commit_batches(warehouse, staging_batches)
        loads.load_model(warehouse, sources, options=options, batches=model_batches)
        log += [
            (run_no, *metrics)
            for metrics in _collect_batch_metrics(staging_batches, row_counters)
        ]


def catch_up_loads(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    runs: int = 3,
) -> DataFrame:
    """Load every source's backlog in `runs` equal batches, and log each run's rows and totals."""
    warehouse = Warehouse(spark, warehouse_dir)
    sources = LandingZone(spark, source_dir)

    def compute_batch_size(load: LoadSpec) -> tuple[str, int]:
        backlog_df = filter_after_cursor(
            sources[load.source], load.marks, warehouse.cursors.get(load.workflow)
        )
        row_count = backlog_df.select(load.marks[-1].column).distinct().count()
        return load.source, max(1, -(-row_count // runs))

    sizes = run_in_parallel(
        spark, [partial(compute_batch_size, load) for load in STAGING_LOADS]
    )
    return load_backlog(warehouse, sources, dict(sizes))
