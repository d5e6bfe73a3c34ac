"""Tests for splitting a large backlog into batches and loading it without redundant work."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from tests.support import (
    make_payment,
    get_physical_plan,
    collect_sorted_rows,
    make_user,
)
from tiffin.operators import batches
from tiffin.operators.merge import MergeRule
from tiffin.plans.lifecycle.backlog import load_backlog
from tiffin.warehouse import catalog, loader


def test_source_is_batched_once_per_run_and_empty_run_skips_load(warehouse, landed):
    sources = landed(
        user_docs=[make_user(1), make_user(2, "u2")], bonus_outbox=[make_payment(1)]
    )
    with (
        patch.object(loader, "next_batch", wraps=loader.next_batch) as next_batch_spy,
        patch.object(
            loader, "resolve_links", wraps=loader.resolve_links
        ) as resolve_links_spy,
    ):
        log_df = load_backlog(warehouse, sources, {"user_docs": 1})
    assert collect_sorted_rows(log_df) == [
        (1, "bonus_outbox", 1, 1, 1, 0),
        (1, "user_docs", 1, 1, 1, 1),
        (2, "user_docs", 1, 2, 2, 2),
    ]
    assert (
        sum("login" in call.args[0].columns for call in next_batch_spy.call_args_list)
        == 3
    )
    assert (
        sum(
            call.args[1].workflow == "sales_facts"
            for call in resolve_links_spy.call_args_list
        )
        == 2
    )


def test_run_scans_batch_once_and_does_not_recount_tables_with_ids(warehouse, landed):
    sources = landed(user_docs=[make_user(1), make_user(2, "u2")])
    df_class = type(sources["user_docs"])
    with (
        patch.object(
            df_class, "count", autospec=True, side_effect=df_class.count
        ) as count_spy,
        patch.object(
            loader, "resolve_links", wraps=loader.resolve_links
        ) as resolve_links_spy,
    ):
        log_df = load_backlog(warehouse, sources, {"user_docs": 1})
    assert collect_sorted_rows(log_df) == [
        (1, "user_docs", 1, 1, 1, 1),
        (2, "user_docs", 1, 2, 2, 2),
    ]
    assert not count_spy.called
    plans = [
        get_physical_plan(call.args[2]) for call in resolve_links_spy.call_args_list
    ]
    assert len(plans) == 4 and not any("Scan parquet" in plan for plan in plans)


def test_load_log_is_accurate_with_duplicates_nulls_updates_and_prior_deletes(
    warehouse, landed
):
    users = [make_user(1), make_user(2, "u2")]
    load_backlog(warehouse, landed(user_docs=users))
    assert load_backlog(warehouse, landed(user_docs=users)).isEmpty()
    users_table = warehouse.table(catalog.DM_USERS)
    users_table.merge(
        users_table.records().limit(0),
        MergeRule(("user_id",), delete_where="user_id = 'u2'"),
    )

    users += [make_user(3, name="Ann")] * 2 + [
        make_user(4, None),
        make_user(5, "u5", login=None),
        make_user(6, "u6"),
    ]
    sources = landed(user_docs=users, bonus_users=[(1, "u1"), (1, "u1"), (2, None)])
    assert collect_sorted_rows(load_backlog(warehouse, sources, {"user_docs": 3})) == [
        (1, "bonus_users", 2, 2, 2, None),
        (1, "user_docs", 3, 5, 3, 1),
        (2, "user_docs", 1, 6, 4, 2),
    ]


@pytest.mark.parametrize("limit", [101, 777, 1000, 1001])
def test_large_batch_boundary_is_exact_without_row_numbering(spark, monkeypatch, limit):
    monkeypatch.setattr(batches, "_MAX_TOP_ROWS", 200)
    source_df = spark.range(2500).selectExpr("(id % 1000) * (id % 1000) AS id")
    with patch.object(
        batches, "number_rows", wraps=batches.number_rows
    ) as number_rows_spy:
        batch = batches.next_batch(source_df, [batches.IdWatermark()], {}, limit)
    assert batch.cursor == {"last_loaded_id": (min(limit, 1000) - 1) ** 2}
    assert batch.size == sum(n % 1000 < limit for n in range(2500))
    assert not number_rows_spy.called
