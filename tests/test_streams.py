"""Streaming tests with out-of-order input and restarts after a failure."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_matches_definition, assert_same_rows, run_query
from tiffin.plans.model.loads import DELIVERIES, SALES
from tiffin.sources.landing import SCHEMAS, LandingZone
from tiffin.streaming import backfill, matching, tables
from tiffin.streaming.runner import StreamRunner
from tiffin.warehouse.store import Warehouse

pytestmark = pytest.mark.concurrent


class InterruptedRunner(StreamRunner):
    """Runner that fails between writing and committing the second micro-batch, then restarts."""

    def run(self, name, stream, write_batch, state_partitions=None):
        written_batches = []

        def write_then_fail(batch_df):
            write_batch(batch_df)
            written_batches.append(batch_df)
            if len(written_batches) == 2:
                raise ConnectionError("stopped for the test")

        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            super().run(name, stream, write_then_fail, state_partitions)
        super().run(name, stream, write_then_fail, state_partitions)
        assert len(written_batches) == 4


def test_older_order_version_does_not_overwrite_newer(spark, shuffled, awkward_dir):
    runner = InterruptedRunner(Warehouse(spark))
    tables.stream_current_orders(runner, *shuffled("order_docs").values())
    orders_df = runner.warehouse.table(tables.CURRENT_ORDERS).records()
    assert_matches_definition(orders_df, awkward_dir, "stream_order_staging")


def test_keeps_first_delivery_item_regardless_of_arrival_order(
    spark, shuffled, awkward_dir
):
    runner = InterruptedRunner(Warehouse(spark))
    tables.keep_first_deliveries(runner, *shuffled("delivery_feed").values())
    deliveries_df = runner.warehouse.table(tables.FIRST_DELIVERIES).records()
    assert_matches_definition(deliveries_df, awkward_dir, "stream_first_deliveries")
    invalid_rows_sql = """SELECT read_seq AS row_id FROM delivery_feed
        EXCEPT SELECT read_seq FROM ({valid_delivery_items})"""
    quarantined_df = runner.warehouse.quarantine(tables.FIRST_DELIVERIES.name).read()
    assert_same_rows(
        quarantined_df.select("row_id"), run_query(awkward_dir, invalid_rows_sql)
    )


def test_counts_each_event_exactly_once_in_its_window(spark, shuffled, awkward_dir):
    runner = InterruptedRunner(Warehouse(spark))
    tables.monitor_outbox(runner, *shuffled("bonus_outbox").values())
    windows_df = runner.warehouse.table(tables.OUTBOX_SLOTS).records()
    assert_matches_definition(windows_df, awkward_dir, "stream_outbox_windows")


def test_matches_orders_and_payments_in_any_arrival_order(spark, shuffled, awkward_dir):
    runner = InterruptedRunner(Warehouse(spark))
    matching.match_payments(runner, shuffled("order_docs", "bonus_outbox"))
    matches_df = runner.warehouse.table(matching.PAYMENT_MATCHES).records()
    assert_matches_definition(matches_df, awkward_dir, "stream_order_payment_match")


def write_landing_quarters(source_dir, landing_dir, quarters):
    """Land the first `quarters` of each streamed source, one file each, and the rest in full."""
    for source in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{source}.parquet")
        table = table.sort_by(table.column_names[0])
        output_dir = landing_dir / f"{source}.parquet"
        output_dir.mkdir(exist_ok=True)
        is_streamed = source in ("order_docs", "bonus_outbox", "delivery_feed")
        num_files, part_rows = (
            (quarters, len(table) // 4 + 1) if is_streamed else (1, len(table))
        )
        for part in range(len(list(output_dir.iterdir())), num_files):
            pq.write_table(
                table.slice(part * part_rows, part_rows), output_dir / f"{part}.parquet"
            )


@pytest.mark.parametrize(
    ("name", "definition"),
    [
        ("stream_order_staging", "stream_order_staging"),
        ("stream_first_deliveries", "stream_first_deliveries"),
        ("stream_outbox_windows", "stream_outbox_windows"),
        ("stream_order_payment_match", "stream_order_payment_match"),
        ("stream_sales_facts", "fact_product_sales"),
        ("stream_settlement_report", "settlement_report"),
        ("stream_courier_ledger", "courier_ledger"),
    ],
)
def test_backfill_picks_up_new_source_files(
    spark, awkward_dir, tmp_path_factory, name, definition
):
    warehouse = Warehouse(spark)
    landing_dir = tmp_path_factory.mktemp(name)
    for quarters in (1, 2, 4):
        write_landing_quarters(awkward_dir, landing_dir, quarters)
        result_df = getattr(backfill, name)(spark, str(landing_dir), warehouse.root)
        assert_matches_definition(result_df, str(landing_dir), definition)


def test_backfill_splits_micro_batches_by_bytes_and_is_idempotent(spark, awkward_dir):
    warehouse = Warehouse(spark)
    landing = LandingZone(spark, f"{warehouse.root}/landing")
    events_df = LandingZone(spark, awkward_dir)["bonus_outbox"]
    events_df.repartition(3).write.parquet(landing.path("bonus_outbox"))
    for _ in range(2):
        df = backfill.stream_outbox_windows(
            spark, landing.folder, warehouse.root, batch_bytes=1
        )
    assert_matches_definition(df, awkward_dir, "stream_outbox_windows")
    assert warehouse.table(tables.OUTBOX_SLOTS).current().change_seq == 3
