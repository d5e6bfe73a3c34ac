"""Incremental load cursors: one JSON object per workflow that records its progress."""

from __future__ import annotations

import json
import threading
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by

from tiffin.operators.batches import Cursor
from tiffin.warehouse.tables import Table


def _parse_cursor(settings: str) -> Cursor:
    try:
        cursor = json.loads(settings)
    except ValueError:
        return {}
    return cursor if isinstance(cursor, dict) else {}


def read_cursors(table: DataFrame, *workflows: str) -> dict[str, Cursor]:
    """Return the latest cursor of each given workflow; missing or malformed cursors are empty."""
    latest_df = (
        table.filter(col("workflow_key").isin(*workflows))
        .groupBy("workflow_key")
        .agg(max_by("workflow_settings", "id"))
    )
    settings = dict(latest_df.collect())
    return {
        workflow: _parse_cursor(settings.get(workflow, "{}")) for workflow in workflows
    }


class CursorStore:
    """Thread-safe store for a warehouse's cursors, which concurrent loads can share.

    The table has one row per workflow, so it is cached in memory and rewritten in full.
    """

    def __init__(self, table: Table):
        self.table = table
        self._lock = threading.Lock()
        self._change_seq = 0
        self._rows: dict[str, dict] = {}

    def _current(self) -> dict[str, dict]:
        manifest = self.table.current()
        if manifest.change_seq != self._change_seq:
            rows = self.table.read().collect() if manifest.partitions else []
            self._rows = {row["workflow_key"]: row.asDict() for row in rows}
            self._change_seq = manifest.change_seq
        return self._rows

    def get(self, workflow: str) -> Cursor:
        """Return a workflow's cursor, or an empty cursor if none has been saved."""
        with self._lock:
            row = self._current().get(workflow)
        return _parse_cursor(row["workflow_settings"]) if row else {}

    def save(self, cursors: Mapping[str, Cursor]) -> None:
        """Atomically upsert the given workflows' cursors, leaving the others unchanged."""
        with self._lock:
            rows = dict(self._current())
            base = self.table.current()
            last_id = base.last_id
            for workflow, cursor in cursors.items():
                existing = rows.get(workflow)
                if cursor == (
                    _parse_cursor(existing["workflow_settings"]) if existing else {}
                ):
                    continue
                last_id += existing is None
                rows[workflow] = {
                    "id": existing["id"] if existing else last_id,
                    "workflow_key": workflow,
                    "workflow_settings": json.dumps(cursor, sort_keys=True),
                    "change_seq": base.change_seq + 1,
                }
            if rows == self._rows:
                return
            cursors_df = self.table.spark.createDataFrame(
                pa.Table.from_pylist(list(rows.values()))
            )
            uncommitted = self.table.draft(cursors_df.coalesce(1))
            self.table.publish(
                base, uncommitted, base.partitions, new_ids=last_id - base.last_id
            )
            self._rows, self._change_seq = rows, base.change_seq + 1
