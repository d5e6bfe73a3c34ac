"""Tests for warehouse tables: stable ids, atomic commits, partition rewrites and cursors."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from tests.support import get_physical_plan, collect_sorted_rows
from tiffin.operators.constraints import ConstraintViolation
from tiffin.operators.keys import MAX_SINGLE_TASK_ROWS
from tiffin.operators.merge import MergeRule
from tiffin.warehouse import folders, tables
from tiffin.warehouse.store import Warehouse
from tiffin.warehouse.tables import TableSpec

SPEC = TableSpec(
    "test", "things", {"k": "bigint", "v": "string"}, ("k",), partition_by="id div 10"
)


@pytest.fixture
def things(spark):
    return lambda start, end, value="'a'": spark.range(start, end).selectExpr(
        "id k", f"{value} v"
    )


@pytest.fixture(params=["small", "large"])
def table(request, split, monkeypatch):
    if request.param == "large":
        monkeypatch.setattr(tables, "LARGE_TABLE_BYTES", 0)
    return Warehouse(split).table(SPEC)


def test_upsert_preserves_existing_ids_and_assigns_new_ids_sequentially(table, things):
    table.upsert(things(0, 25))
    initial_ids = dict(collect_sorted_rows(table.read(), "k", "id"))
    table.upsert(things(20, 40, "'b'"))
    ids = dict(collect_sorted_rows(table.read(), "k", "id"))
    assert initial_ids.items() <= ids.items() and sorted(ids.values()) == list(
        range(1, 41)
    )
    assert collect_sorted_rows(table.records()) == [
        (k, "a" if k < 20 else "b") for k in range(40)
    ]
    assert collect_sorted_rows(table.changed_after(1), "k") == [
        (k,) for k in range(20, 40)
    ]


def test_merge_rewrites_only_changed_partitions(table, things):
    table.merge(things(1, 30), MergeRule(("k",)), number_by=["k"])
    before = table.current()
    table.upsert(things(1, 30))
    assert table.current() == before

    table.upsert(things(1, 30, "if(id = 15, 'b', 'a')"))
    after = table.current()
    assert [
        p for p in after.partitions if after.partitions[p] != before.partitions[p]
    ] == ["1"]


def test_empty_partition_is_dropped_and_its_ids_are_not_reused(table, things):
    table.merge(things(1, 15), MergeRule(("k",)), number_by=["k"])
    table.merge(things(1, 5), MergeRule(("k",), delete_where="k >= 8"))
    assert list(table.current().partitions) == ["0"]
    table.upsert(things(99, 100))
    assert collect_sorted_rows(table.read(), "k", "id") == [
        *((k, k) for k in range(1, 8)),
        (99, 15),
    ]


@pytest.mark.parametrize("rows", [3, MAX_SINGLE_TASK_ROWS + 1])
def test_ids_follow_declared_order_for_any_batch_size(split, things, rows):
    table = Warehouse(split).table(replace(SPEC, id_order=("v",), partition_by=None))
    table.merge(things(0, rows, "string(999999 - id)"), MergeRule(("k",)), at_most=rows)
    table.upsert(things(-rows, 1, "string(100000 - id)"))
    correct_ids_df = table.read().filter(f"id = {rows} - k")
    assert correct_ids_df.count() == table.current().last_id == 2 * rows


def test_merges_batches_with_different_columns_in_one_write(table, spark):
    columns = {**SPEC.columns, "w": "string"}
    table = Warehouse(spark).table(replace(SPEC, columns=columns, tracked=("v",)))
    table.upsert(
        spark.createDataFrame([(k, "v", "w") for k in (1, 2, 3, 4)], list(columns))
    )
    v_df = spark.createDataFrame([(k, "V") for k in (1, 2, 5, 6)], ["k", "v"])
    w_df = spark.createDataFrame([(k, "W") for k in (2, 3, 6, 7)], ["k", "w"])
    table.merge_together(
        [(v_df, MergeRule(("k",))), (w_df, MergeRule(("k",), insert=False))]
    )
    assert [
        f"{k}{v}{w or '-'}" for k, v, w in collect_sorted_rows(table.records())
    ] == ("1Vw 2VW 3vW 4vw 5V- 6VW".split())
    assert table.current().change_seq == 2
    assert collect_sorted_rows(table.former_values.read()) == [(1, "v", 2), (2, "v", 2)]


def test_failed_write_leaves_table_unchanged(spark, warehouse, things):
    spec = replace(SPEC, surrogate_id=False, partition_by=None)
    warehouse.table(spec).insert_absent(things(0, 3))
    with pytest.raises(PySparkException):
        warehouse.table(spec).insert_absent(
            things(3, 50, "if(id = 49, raise_error('lost'), 'b')")
        )
    reopened_table = Warehouse(spark, warehouse.root).table(spec)
    assert collect_sorted_rows(reopened_table.records()) == [
        (0, "a"),
        (1, "a"),
        (2, "a"),
    ]


def test_reader_keeps_snapshot_and_conflicting_write_is_rejected(
    spark, warehouse, things
):
    table = warehouse.table(SPEC)
    table.upsert(things(0, 2))
    base_version = table.current()
    snapshot_df = table.records()
    draft = table.draft(table.read())
    Warehouse(spark, warehouse.root).table(SPEC).upsert(things(0, 2, "'b'"))
    with pytest.raises(RuntimeError, match="another writer"):
        table.publish(base_version, draft)
    assert (
        collect_sorted_rows(snapshot_df, "v") == [("a",)] * 2
        and collect_sorted_rows(table.records(), "v") == [("b",)] * 2
    )


@pytest.mark.parametrize(("keys", "conflicts"), [([5, 6, 6], [6]), ([2, 7], [2])])
def test_strict_insert_rejects_entire_batch_on_duplicate_key(
    spark, table, things, keys, conflicts
):
    table.insert_strict(things(0, 3))
    batch_df = spark.createDataFrame([(key, "b") for key in keys], "k bigint, v string")
    with pytest.raises(ConstraintViolation) as exc_info:
        table.insert_strict(batch_df)
    assert collect_sorted_rows(exc_info.value.rows, "k") == [
        (key,) for key in conflicts
    ]
    assert table.read().count() == 3


def test_compacts_small_appends_without_changing_rows(warehouse, things, monkeypatch):
    monkeypatch.setattr(folders, "MAX_FOLDERS_PER_PARTITION", 4)
    table = warehouse.table(SPEC)
    for key in range(1, 6):
        table.upsert(things(key, key + 1))
    assert len(table.current().folders()) == 1
    assert collect_sorted_rows(table.read(), "k", "id", "change_seq") == [
        (k, k, k) for k in range(1, 6)
    ]


def test_replaces_pointer_file_on_non_local_file_system(warehouse):
    warehouse.files._is_local = False
    for text in ("old", "new"):
        warehouse.files.replace_text(f"{warehouse.root}/pointer", text)
    assert warehouse.files.read_text(f"{warehouse.root}/pointer") == "new"


def test_cursors_are_upserted_by_workflow(spark, warehouse):
    warehouse.cursors.save({"a": {"last_loaded_id": 2**62}, "b": {"paused": True}})
    other_cursors = Warehouse(spark, warehouse.root).cursors
    other_cursors.save({"a": {"last_loaded_id": 2**62 + 1}, "c": {}})
    other_cursors.save({"b": {"paused": True}})
    assert warehouse.cursors.get("a") == {"last_loaded_id": 2**62 + 1}
    assert collect_sorted_rows(
        other_cursors.table.read(), "id", "workflow_key", "change_seq"
    ) == [
        (1, "a", 2),
        (2, "b", 1),
    ]


def test_merge_does_not_shuffle_numbered_or_unchanged_rows_by_key(split):
    session = split.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    table = Warehouse(session).table(SPEC)
    draft_calls = []
    table.upsert(
        session.createDataFrame([(k, "a") for k in range(5)], "k bigint, v string")
    )

    def draft_spy(df, **options):
        draft_calls.append((df.count(), "hashpartitioning" in get_physical_plan(df)))
        return folders.VersionedDataset.draft(table, df, **options)

    table.draft = draft_spy
    table.upsert(
        session.createDataFrame([(k, "b") for k in range(4, 30)], "k bigint, v string")
    )
    assert draft_calls == [(5, False)]
    assert collect_sorted_rows(table.records()) == [
        (k, "a" if k < 4 else "b") for k in range(30)
    ]
