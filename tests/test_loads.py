"""Incremental load behavior: late-arriving, invalid and duplicate rows, and failure recovery."""

from __future__ import annotations

import json
import random
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from functools import partial

import pytest

from tests.support import (
    assert_matches_definition,
    make_courier,
    make_delivery,
    make_line_item,
    make_order,
    make_payment,
    run_query,
    make_restaurant,
    collect_sorted_rows,
    make_user,
)
from tiffin.operators.constraints import ConstraintViolation
from tiffin.plans.lifecycle.rebuild import rebuild_from_staging
from tiffin.plans.model import handlers, loads
from tiffin.plans.model.jobs import build_order_overview
from tiffin.plans.model.views import IncompleteModelError, StoredModel
from tiffin.plans.staging.gate import outbox_batch_gate
from tiffin.plans.staging.jobs import stage_order_system
from tiffin.sources.landing import DOCUMENT_TABLES
from tiffin.warehouse import catalog
from tiffin.warehouse.loader import LoadOptions, run_until_caught_up, run_loads
from tiffin.warehouse.store import Warehouse

pytestmark = pytest.mark.concurrent

DIMENSION_SOURCES = {
    "user_docs": [make_user(1)],
    "restaurant_docs": [make_restaurant(1)],
}
SALES_LOADS = loads.with_dimension_dependencies(loads.SALES)

make_cancelled_order = partial(make_order, changed="2024-03-01", status="CANCELLED")


def test_payment_is_pending_until_order_arrives_and_replay_is_idempotent(spark, landed):
    warehouse = Warehouse(spark)
    payments = [
        make_payment(
            1,
            lines=[
                make_line_item(),
                make_line_item(),
                make_line_item(cost=-1),
                make_line_item("unknown"),
            ],
        )
    ]
    loads.load_model(warehouse, landed(bonus_outbox=payments), SALES_LOADS)
    assert collect_sorted_rows(warehouse.pending("sales_facts").read(), "line_no") == [
        (1,),
        (2,),
        (4,),
    ]

    sources = landed(
        **DIMENSION_SOURCES, order_docs=[make_order(1)], bonus_outbox=payments
    )
    for _ in range(2):
        loads.load_model(warehouse, sources, SALES_LOADS)
        assert collect_sorted_rows(StoredModel(warehouse).sales, "line_no") == [
            (1,),
            (2,),
        ]
        assert collect_sorted_rows(
            warehouse.pending("sales_facts").read(), "line_no", "waiting_for"
        ) == [(4, "dm_products")]
        assert collect_sorted_rows(
            warehouse.quarantine("sales_facts").read(), "line_no", "reason"
        ) == [(3, "price is below 0")]
        warehouse.cursors.save({"sales_facts": {}})


def test_drop_mode_discards_unresolved_rows(spark, landed):
    warehouse = Warehouse(spark)
    options = LoadOptions(on_unresolved="drop")
    loads.load_model(
        warehouse, landed(bonus_outbox=[make_payment(1)]), SALES_LOADS, options
    )
    assert warehouse.pending("sales_facts").is_empty()
    assert warehouse.cursors.get("sales_facts") == {"last_loaded_id": 1}


def test_strict_load_fails_without_writing_or_advancing_cursor(spark, landed):
    warehouse = Warehouse(spark)
    sources = landed(user_docs=[make_user(1), make_user(2, "u2", login=None)])
    with pytest.raises(ConstraintViolation) as exc_info:
        run_loads(warehouse, [loads.USERS], sources, LoadOptions(on_invalid="fail"))
    assert collect_sorted_rows(exc_info.value.rows, "row_id", "reason") == [
        (2, "login has no valid value")
    ]
    assert warehouse.table(catalog.DM_USERS).is_empty() and not warehouse.cursors.get(
        "users"
    )


def test_late_arriving_courier_resolves_order_and_earliest_delivery_record(
    spark, landed
):
    warehouse = Warehouse(spark)
    deliveries = [
        make_delivery(1, courier_id="c2", rate=3),
        make_delivery(2),
        make_delivery(3, "d2", courier_id="c2"),
    ]
    tables = {
        **DIMENSION_SOURCES,
        "order_docs": [make_order(1)],
        "delivery_feed": deliveries,
    }
    couriers = [make_courier(1), make_courier(2, "c2", "Kim Ode", fetched="2024-02-05")]
    states = []
    for landed_couriers in (couriers[:1], couriers):
        loads.load_model(warehouse, landed(**tables, courier_feed=landed_couriers))
        model = StoredModel(warehouse)
        (assigned_courier,) = collect_sorted_rows(
            build_order_overview(model), "courier_name"
        )
        states.append(
            (
                *assigned_courier,
                collect_sorted_rows(
                    model.deliveries, "delivery_id", "courier_id", "rate"
                ),
            )
        )
    assert states == [
        (None, [("d1", "c1", 5)]),
        ("Kim Ode", [("d1", "c2", 3), ("d2", "c2", 5)]),
    ]


def test_orders_can_use_update_ts_as_order_time(spark, landed):
    warehouse = Warehouse(spark)
    orders = [make_order(1), make_order(2, "o2", changed="2024-01-31 23:51")]
    sources = landed(**DIMENSION_SOURCES, order_docs=orders)
    update_ts_handler = partial(handlers.extract_order_versions, order_time="update_ts")
    run_loads(warehouse, loads.LOAD_STEPS[0], sources)
    run_loads(warehouse, [replace(loads.ORDERS, handler=update_ts_handler)], sources)
    assert collect_sorted_rows(
        warehouse.table(catalog.DM_ORDERS).read(), "order_key"
    ) == [("o1",)]
    assert collect_sorted_rows(warehouse.pending("orders").read(), "waiting_for") == [
        ("dm_timestamps",)
    ]


@pytest.mark.parametrize(
    "place", ["dds/", "quarantine/", "pending/", "srv_wf_settings"]
)
def test_load_can_be_retried_after_any_write_failure(spark, landed, place):
    warehouse = Warehouse(spark)
    initial_orders = [make_order(1)]
    new_orders = [
        make_order(2, "o2", products=["p3", None]),
        make_order(3, "o3", restaurant_id="r2"),
    ]
    run_loads(warehouse, [loads.PRODUCTS], landed(order_docs=initial_orders))
    sources = landed(**DIMENSION_SOURCES, order_docs=initial_orders + new_orders)
    run_loads(warehouse, [loads.RESTAURANTS], sources)

    failing_warehouse = Warehouse(spark, warehouse.root)

    def failing_replace_text(path, text):
        if place in path.removeprefix(warehouse.root):
            raise ConnectionError
        warehouse.files.replace_text(path, text)

    failing_warehouse.files.replace_text = failing_replace_text
    with pytest.raises(ConnectionError):
        run_loads(failing_warehouse, [loads.PRODUCTS], sources)
    assert run_loads(warehouse, [loads.PRODUCTS], sources) == {"products": 2}

    products_df = warehouse.table(catalog.DM_PRODUCTS).read()
    assert collect_sorted_rows(products_df, "product_id") == [("p1",), ("p2",), ("p3",)]
    assert collect_sorted_rows(
        warehouse.pending("products").read(), "read_seq", "line_no"
    ) == [(3, 1), (3, 2)]
    assert collect_sorted_rows(
        warehouse.quarantine("products").read(), "row_id", "line_no"
    ) == [(2, 2)]


@pytest.mark.parametrize("seed", range(3))
def test_late_arriving_versions_are_loaded_with_random_batch_limits(
    spark, landed, seed
):
    rng = random.Random(seed)
    warehouse = Warehouse(spark)
    versions = [make_user(0, "u0", changed="2024-02-01")] + [
        make_user(
            seq,
            f"u{rng.randrange(9)}",
            f"Name {seq}",
            changed=f"2024-01-0{rng.randint(1, 5)}",
        )
        for seq in range(1, 11)
    ]
    for landed_count in (1, rng.randint(4, 8), 11):
        sources = landed(user_docs=versions[:landed_count] + versions[:2])
        run_loads(
            warehouse, [loads.USERS], sources, LoadOptions(limit=rng.randint(1, 2))
        )
    run_until_caught_up(warehouse, [loads.USERS], sources, LoadOptions(limit=3))
    latest_seq_by_user = {
        version[1]: version[0]
        for version in sorted(versions, key=lambda v: (v[4], v[0]))
    }
    users_df = warehouse.table(catalog.DM_USERS).read()
    assert (
        dict(collect_sorted_rows(users_df, "user_id", "read_seq")) == latest_seq_by_user
    )


def test_batched_job_runs_until_caught_up(spark, landed):
    warehouse = Warehouse(spark)
    users = [make_user(seq, f"u{seq}") for seq in range(5)]
    staged_df = stage_order_system(
        spark, landed(user_docs=users).folder, warehouse.root, batch_size=2
    )
    assert (
        staged_df.count() == 5
        and warehouse.table(catalog.STG_USERS).current().change_seq == 3
    )


def test_rebuild_from_staging_reflects_updates(spark, landed):
    warehouse = Warehouse(spark)
    orders = [make_order(1), make_order(2, "o2")]
    for order_updates, expected_settlement in (
        ([], 150),
        ([make_cancelled_order(3, "o2")], 75),
    ):
        payments = [make_payment(1), make_payment(2, "o2")]
        source_dir = landed(
            **DIMENSION_SOURCES,
            order_docs=orders + order_updates,
            bonus_outbox=payments,
        ).folder
        totals_df = rebuild_from_staging(spark, source_dir, warehouse.root)
        control_sums = dict(collect_sorted_rows(totals_df, "table_name", "control_sum"))
        assert (
            control_sums["fct_product_sales"],
            control_sums["dm_settlement_report"],
        ) == (200, expected_settlement)


def test_staging_preserves_full_document_for_each_version(spark, awkward_dir):
    staged_df = stage_order_system(spark, awkward_dir)
    assert_matches_definition(
        staged_df.drop("object_value"), awkward_dir, "staged_documents"
    )

    def parse_sorted_object(pairs):
        assert [key for key, _ in pairs] == sorted(key for key, _ in pairs)
        return dict(pairs)

    versions = {
        (name, row.pop("read_seq")): row
        for name in DOCUMENT_TABLES
        for row in run_query(awkward_dir, f"FROM {name}").to_pylist()
    }
    for row in staged_df.collect():
        expected = {
            name: (
                value.isoformat(" ", "seconds")
                if isinstance(value, datetime)
                else value
            )
            for name, value in versions[row.source_table, row.read_seq].items()
        }
        actual = json.loads(
            row.object_value, parse_float=Decimal, object_pairs_hook=parse_sorted_object
        )
        assert actual == expected and "\\u04" not in row.object_value


def test_quality_gate_blocks_cursor_until_invalid_event_is_fixed(spark, landed):
    warehouse = Warehouse(spark)
    events = [make_payment(10 * n) for n in range(1, 8)]
    # The malformed payload is synthetic test data.
    corrupted_events = [*events[:4], (*events[4][:3], '{"order_id": '), *events[5:]]

    def run_gate(outbox):
        source_dir = landed(bonus_outbox=outbox).folder
        report_df = outbox_batch_gate(spark, source_dir, warehouse.root, batch_size=2)
        staged_count = warehouse.table(catalog.STG_EVENTS).read().count()
        statuses = [
            status for _, status in collect_sorted_rows(report_df, "batch_no", "status")
        ]
        return (
            statuses,
            staged_count,
            warehouse.cursors.get("bonus_outbox")["last_loaded_id"],
        )

    assert run_gate(corrupted_events[4:]) == (["failed", "blocked"], 0, -1)
    assert run_gate(corrupted_events) == (
        ["committed", "committed", "failed", "blocked"],
        4,
        40,
    )
    assert run_gate(events) == (["committed", "committed"], 7, 70)


def test_retry_after_fact_load_failure_does_not_reload_dimensions(spark, landed):
    failing_warehouse = Warehouse(spark)
    sources = landed(
        **DIMENSION_SOURCES, order_docs=[make_order(1)], bonus_outbox=[make_payment(1)]
    )
    original_save = failing_warehouse.cursors.save

    def fail_on_sales_cursor(cursors):
        if "sales_facts" in cursors:
            raise ConnectionError
        original_save(cursors)

    failing_warehouse.cursors.save = fail_on_sales_cursor
    with pytest.raises(ConnectionError):
        loads.load_model(failing_warehouse, sources, SALES_LOADS)
    warehouse = Warehouse(spark, failing_warehouse.root)
    with pytest.raises(IncompleteModelError):
        StoredModel(warehouse)
    read_counts = loads.load_model(warehouse, sources, SALES_LOADS)
    assert {workflow for workflow, count in read_counts.items() if count} == {
        "sales_facts"
    }
    assert collect_sorted_rows(
        StoredModel(warehouse).sales, "order_key", "line_no"
    ) == [("o1", 1)]
