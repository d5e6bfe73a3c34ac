"""Session settings, the shared checkpoint directory and helpers that run Spark actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

T = TypeVar("T")

# Range of input bytes per task in which `repartition_if_small` is worth the shuffle.
_SPREAD_MIN_BYTES = 100_000
_SPREAD_MAX_BYTES = 16_000_000

_CHECKPOINT_DIR_LOCK = threading.Lock()

REQUIRED_SETTINGS = {
    # If a JSON payload has duplicate keys, keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Joins rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing column call sites and full plan descriptions costs more than query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # One warehouse cycle compiles far more than the default of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session for warehouse jobs. `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("tiffin")
    builder = builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    return configure_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings that the library depends on to a running session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`, shared by all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _CHECKPOINT_DIR_LOCK:
        current_dir = sc.getCheckpointDir()
        if configured_dir and (
            current_dir is None
            or urlsplit(configured_dir).path.strip("./") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder shared by all executors"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tiffin-"))
        return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage, so it is computed once and survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute small aggregates over them in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def estimated_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate, which for a plain scan is the total file size."""
    return int(rows._jdf.queryExecution().analyzed().stats().sizeInBytes())


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores before expensive parsing.

    A small file often has a single row group, so it is read by a single task. Large inputs
    already have enough splits and are returned unchanged.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size = 0 if rows.isStreaming else estimated_bytes(rows)
    num_partitions = min(cores, size // _SPREAD_MIN_BYTES)
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and size < cores * _SPREAD_MAX_BYTES
        else rows
    )


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure, if any.
    """
    actions = list(actions)
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
