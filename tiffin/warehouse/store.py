"""Access to a warehouse directory: all layers, their cursors and auxiliary tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tiffin.session import configure_session, run_in_parallel, scratch_path
from tiffin.warehouse.catalog import ALL_TABLES, CURSORS
from tiffin.warehouse.cursors import CursorStore
from tiffin.warehouse.files import FileSystemClient
from tiffin.warehouse.folders import VersionedDataset
from tiffin.warehouse.tables import DAYS_PER_PARTITION, Table, TableSpec

# Schema of a rejected source row: id, array position (0 outside arrays), reason and raw text.
REJECTION_COLUMNS = {
    "row_id": "bigint",
    "line_no": "int",
    "reason": "string",
    "record": "string",
}


class Warehouse:
    """A warehouse at `root`, which defaults to a new path in the shared scratch directory.

    For date-partitioned tables, the session config `spark.tiffin.daysPerPartition` sets the number
    of days per partition. It can be changed at any time; existing rows are not repartitioned.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = configure_session(spark)
        self.root = (root or scratch_path(spark, "warehouse")).rstrip("/")
        self.files = FileSystemClient(spark, self.root)
        self._days = int(
            spark.conf.get("spark.tiffin.daysPerPartition", str(DAYS_PER_PARTITION))
        )
        self.cursors = CursorStore(self.table(CURSORS))

    def table(self, spec: TableSpec) -> Table:
        """Return the table defined by `spec`."""
        return Table(self.spark, self.files, self.root, spec, self._days)

    def create_tables(self) -> None:
        """Create any missing tables, leaving existing tables and their data unchanged."""
        run_in_parallel(self.spark, [self.table(spec).create for spec in ALL_TABLES])

    def quarantine(self, workflow: str) -> Table:
        """Return a workflow's quarantine table of rejected source rows and their reasons."""
        spec = TableSpec(
            "quarantine",
            workflow,
            REJECTION_COLUMNS,
            key=("row_id", "line_no"),
            surrogate_id=False,
            partition_by=None,
        )
        return self.table(spec)

    def damaged_lines(self, source: str) -> Table:
        """Return the quarantine table of a source's corrupt export lines, each with its file."""
        columns = {"file": "string", "line": "string"}
        spec = TableSpec(
            "quarantine",
            f"{source}_export",
            columns,
            key=tuple(columns),
            surrogate_id=False,
            partition_by=None,
        )
        return self.table(spec)

    def pending(self, workflow: str) -> VersionedDataset:
        """Return a workflow's pending store of valid rows awaiting late-arriving dimensions."""
        return VersionedDataset(
            self.spark, self.files, f"{self.root}/pending/{workflow}"
        )
