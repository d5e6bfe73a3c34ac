"""Staging and model loads share one read per source and match the results of separate reads."""

from __future__ import annotations

import pytest

from tests.support import (
    parse_ts,
    get_physical_plan,
    make_restaurant,
    collect_sorted_rows,
    make_user,
)
from tiffin.operators.batches import next_batch
from tiffin.plans.model.loads import MODEL_LOADS
from tiffin.sources.landing import DOCUMENT_WATERMARKS


def test_batch_scan_skips_loaded_rows_and_includes_late_arriving_rows(landed):
    old_date, new_date = "2024-01-01", "2024-03-01"
    users = [
        make_user(seq, changed=day)
        for seq, day in enumerate([old_date, new_date, old_date, old_date], 1)
    ]
    cursor = {"last_loaded_id": 3, "last_loaded_ts": "2024-02-01T00:00:00"}
    batch = next_batch(
        landed(user_docs=users)["user_docs"], DOCUMENT_WATERMARKS, cursor
    )
    assert collect_sorted_rows(batch.rows, "read_seq") == [(2,), (4,)]
    assert "GreaterThanOrEqual(read_seq,2)" in get_physical_plan(batch.rows)
