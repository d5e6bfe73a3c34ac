"""Versioned Parquet datasets, committed by atomically replacing a manifest file.

Spark cannot overwrite a path that it is reading, and an interrupted overwrite loses the table.
Each write therefore goes to a new directory, and a manifest lists the active directories:

    <path>/data/<write id>/part=<partition>/*.parquet
    <path>/current.json

Readers see the previous snapshot until the manifest is replaced. Only one writer at a time
is supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tiffin.warehouse.files import FileSystemClient

# Once small appends fragment a partition into this many directories, the next write compacts it.
MAX_FOLDERS_PER_PARTITION = 32


@dataclass(frozen=True)
class Manifest:
    """Snapshot metadata: schema, directories per partition, last assigned id and commit count."""

    columns: Mapping[str, str] = field(default_factory=dict)
    partitions: Mapping[str, list[str]] = field(default_factory=dict)
    last_id: int = 0
    change_seq: int = 0

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the data directories of the given partitions (all partitions by default)."""
        names = self.partitions if partitions is None else partitions
        return [
            directory for name in names for directory in self.partitions.get(name, [])
        ]

    def scattered(self) -> set[str]:
        """Return the fragmented partitions that need compaction."""
        return {
            n
            for n, dirs in self.partitions.items()
            if len(dirs) >= MAX_FOLDERS_PER_PARTITION
        }


@dataclass(frozen=True)
class UncommittedWrite:
    """Data that is written but not yet committed, with one directory per partition."""

    columns: Mapping[str, str]
    partitions: Mapping[str, str] = field(default_factory=dict)


class VersionedDataset:
    """A Parquet dataset at `path`, partitioned by a SQL expression and sorted within files."""

    def __init__(
        self,
        spark: SparkSession,
        files: FileSystemClient,
        path: str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._sort_by = sort_by
        self._files = files
        self._pointer_file = f"{path}/current.json"

    def current(self) -> Manifest:
        """Return the current manifest, or an empty one if nothing has been committed."""
        if not self._files.exists(self._pointer_file):
            return Manifest()
        return Manifest(**json.loads(self._files.read_text(self._pointer_file)))

    def is_empty(self) -> bool:
        """Return whether the dataset has no rows."""
        return not self.current().partitions

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of all or the given partitions. Later writes do not affect the result."""
        manifest = self.current()
        return self._scan(manifest.folders(partitions), manifest.columns)

    def _scan(
        self, directories: Collection[str], columns: Mapping[str, str]
    ) -> DataFrame:
        if not columns:
            raise FileNotFoundError(f"nothing has been stored at {self.path}")
        if not directories:
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
            ]
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{d}" for d in directories)
        )

    def draft(
        self, rows: DataFrame, clustered: bool = False, added: DataFrame | None = None
    ) -> UncommittedWrite:
        """Write rows to a new directory without making them visible to readers.

        Unless already `clustered` by partition, rows are rebalanced so that each partition has
        few files and large partitions are split across tasks. `added` holds additional rows
        that are already clustered.
        """
        write_dir = f"data/{uuid.uuid4().hex}"
        part_expr = f"{self.partition_by or 0} AS part"
        output_df = rows.selectExpr("*", part_expr)
        if self.partition_by and not clustered:
            output_df = output_df.hint("rebalance", "part")
        if added is not None:
            output_df = output_df.unionByName(added.selectExpr("*", part_expr))
        writer = output_df.sortWithinPartitions(
            "part", *self._sort_by
        ).write.partitionBy("part")
        # The manifest marks a write as complete, so no _SUCCESS file is needed.
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
        writer.parquet(f"{self.path}/{write_dir}")
        names = [
            n
            for n in self._files.names(f"{self.path}/{write_dir}")
            if n.startswith("part=")
        ]
        return UncommittedWrite(
            dict(rows.dtypes),
            {n.removeprefix("part="): f"{write_dir}/{n}" for n in names},
        )

    def publish(
        self,
        base: Manifest,
        uncommitted: UncommittedWrite,
        replace: Collection[str] = (),
        new_ids: int = 0,
    ) -> None:
        """Commit a write on top of `base`, dropping the existing data in `replace` partitions."""
        if base.columns and not uncommitted.partitions and not replace:
            return
        if self.current() != base:
            raise RuntimeError(f"another writer has changed {self.path}")
        partitions = {
            name: base.folders([name]) for name in base.partitions.keys() - set(replace)
        }
        for name, directory in uncommitted.partitions.items():
            partitions.setdefault(name, []).append(directory)
        manifest = Manifest(
            uncommitted.columns,
            dict(sorted(partitions.items())),
            base.last_id + new_ids,
            base.change_seq + 1,
        )
        self._files.replace_text(self._pointer_file, json.dumps(asdict(manifest)))

    def append(self, rows: DataFrame) -> None:
        """Append rows, compacting any fragmented partitions in the same commit."""
        base = self.current()
        if fragmented := base.scattered():
            rows = rows.unionByName(self.read(fragmented))
        self.publish(base, self.draft(rows), replace=fragmented)
