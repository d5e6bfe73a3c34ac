"""Read source directories as streams and run streaming queries that write to a warehouse."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tiffin.operators.conform import union_all
from tiffin.session import configure_session, materialize
from tiffin.sources.landing import SCHEMAS, Sources
from tiffin.warehouse.store import Warehouse

# Streaming DataFrames keyed by source table name.
Streams = Mapping[str, DataFrame]

# A micro-batch reads whole files up to about this many bytes, regardless of backlog size.
BATCH_BYTES = 64 << 30


def read_file_stream(
    spark: SparkSession, source: str, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read the Parquet files at `path` as a stream with the source's declared schema."""
    reader = configure_session(spark).readStream.schema(SCHEMAS[source])
    # By default Spark would skip a file that is a week older than the newest one seen.
    reader = reader.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")
    # Spark can only stream a single file if its path is given as a glob pattern.
    return reader.parquet(re.sub(r"(\w)/*$", r"[\1]", path))


@contextmanager
def _override_shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily use `count` shuffle partitions. Streams started here keep that count."""
    config_key = "spark.sql.shuffle.partitions"
    original_count = spark.conf.get(config_key)
    spark.conf.set(config_key, count)
    try:
        yield
    finally:
        spark.conf.set(config_key, original_count)


@dataclass(frozen=True)
class StreamRunner:
    """Runs named streaming queries and stores their checkpoints in the warehouse.

    With a trigger `interval` such as "15 minutes", a query runs indefinitely. Without one, it
    processes all available data and stops.
    """

    warehouse: Warehouse
    interval: str | None = None

    def _start(
        self,
        name: str,
        stream: DataFrame,
        write_batch: Callable[[DataFrame], None],
        output_mode: str,
    ) -> StreamingQuery:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Streams run in a cloned session that may have adaptive query execution disabled.
            configure_session(batch.sparkSession)
            write_batch(batch)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.warehouse.root}/streams/{name}")
            .trigger(**trigger)
            .start()
        )

    def run(
        self,
        name: str,
        stream: DataFrame,
        write_batch: Callable[[DataFrame], None],
        state_partitions: int | None = None,
    ) -> None:
        """Pass each micro-batch to `write_batch`, which must be idempotent to handle replays.

        For a streaming aggregation, set `state_partitions`. The query then runs in update mode,
        so `write_batch` receives only the groups that changed.
        """
        if state_partitions is None:
            query = self._start(name, stream, write_batch, "append")
        else:
            with _override_shuffle_partitions(stream.sparkSession, state_partitions):
                query = self._start(name, stream, write_batch, "update")
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def run_together(
        self,
        name: str,
        streams: Streams,
        write_batch: Callable[[Sources], None],
        read_once: bool = False,
    ) -> None:
        """Union several streams into one query, so that shared tables have a single writer.

        Predicate pushdown and column pruning do not apply to a micro-batch, so each use of a
        source fully scans all the batch's files. With `read_once`, the batch is materialized first.
        """
        tagged_stream = union_all(
            df.select(lit(source).alias("source"), struct("*").alias(source))
            for source, df in streams.items()
        )

        def split_by_source(batch: DataFrame) -> Sources:
            batch = materialize(batch) if read_once else batch
            return {
                s: batch.filter(col("source") == s).select(f"{s}.*") for s in streams
            }

        self.run(name, tagged_stream, lambda batch: write_batch(split_by_source(batch)))
