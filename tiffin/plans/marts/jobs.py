"""Jobs that rebuild a mart from the sources, or refresh it and report what changed."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace
from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_date

from tiffin.functions.payouts import PER_DELIVERY_SCALE, coalesce_zero, to_money
from tiffin.functions.times import is_before
from tiffin.operators.conform import union_all
from tiffin.operators.merge import diff_snapshots
from tiffin.plans.marts.figures import build_ledger_rows, build_settlement_rows
from tiffin.plans.marts.publishing import ensure_database, publish_mart
from tiffin.plans.marts.refresh import (
    LEDGER,
    SETTLEMENTS,
    Mart,
    refresh_marts,
    write_mart,
)
from tiffin.plans.model.loads import (
    DELIVERIES,
    SALES,
    apply_to_model,
    with_dimension_dependencies,
)
from tiffin.plans.model.views import SourceModel
from tiffin.session import run_in_parallel
from tiffin.sources.landing import LandingZone, Sources, filter_sources
from tiffin.warehouse.loader import LoadSpec
from tiffin.warehouse.store import Warehouse

# Stored separately from the active ledger so that the two pay scales can be compared.
_PER_ORDER_LEDGER = replace(
    LEDGER, spec=replace(LEDGER.spec, name="dm_courier_ledger_per_order")
)

_PUBLISHED_COLUMNS = (
    "table_name party_id party_name period_start orders_count orders_total_sum"
    " order_processing_fee reward_sum orders_bonus_payment_sum orders_bonus_granted_sum rate_avg"
    " courier_order_sum courier_tips_sum"
).split()


def _rebuild_mart(warehouse: Warehouse, mart: Mart, df: DataFrame) -> DataFrame:
    # The mart no longer reflects the stored model, so reset its cursor to force a full refresh.
    warehouse.cursors.save({mart.spec.name: {}})
    write_mart(warehouse, mart, df)
    return warehouse.table(mart.spec).records()


def settlement_report(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the daily restaurant settlement: closed orders, sales, bonuses, fee and reward.

    Rows with a negative reward are quarantined.
    """
    settlements_df = build_settlement_rows(SourceModel(LandingZone(spark, source_dir)))
    return _rebuild_mart(Warehouse(spark, warehouse_dir), SETTLEMENTS, settlements_df)


def courier_ledger(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the monthly courier payouts: the rating tier's commission or minimum, plus tips."""
    ledger_df = build_ledger_rows(SourceModel(LandingZone(spark, source_dir)))
    return _rebuild_mart(Warehouse(spark, warehouse_dir), LEDGER, ledger_df)


def courier_ledger_per_order(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the courier payouts using the pay scale with a per-delivery minimum."""
    ledger_df = build_ledger_rows(
        SourceModel(LandingZone(spark, source_dir)), PER_DELIVERY_SCALE
    )
    return _rebuild_mart(Warehouse(spark, warehouse_dir), _PER_ORDER_LEDGER, ledger_df)


def _replay_mart_refresh(
    warehouse: Warehouse,
    sources: Sources,
    mart: Mart,
    fact_load: LoadSpec,
    **cutoff_filters: Column,
) -> Iterator[DataFrame]:
    """Yield a mart snapshot after loading the rows before the cutoff, then one after the rest."""
    initial_sources = filter_sources(sources, **cutoff_filters)
    remaining_sources = {
        name: sources[name].filter(~cond) for name, cond in cutoff_filters.items()
    }
    for batches in (initial_sources, remaining_sources):
        apply_to_model(warehouse, batches, with_dimension_dependencies(fact_load))
        refresh_marts(warehouse, [mart])
        yield warehouse.table(mart.spec).records()


def _replay_settlement_refresh(
    warehouse: Warehouse, sources: Sources, cut: datetime
) -> Iterator[DataFrame]:
    filters = {
        "order_docs": is_before("update_ts", cut),
        "bonus_outbox": is_before("event_ts", cut),
    }
    return _replay_mart_refresh(warehouse, sources, SETTLEMENTS, SALES, **filters)


def _replay_ledger_refresh(
    warehouse: Warehouse, sources: Sources, cut: datetime
) -> Iterator[DataFrame]:
    return _replay_mart_refresh(
        warehouse,
        sources,
        LEDGER,
        DELIVERIES,
        delivery_feed=is_before("fetched_at", cut),
    )


def refresh_settlement_report(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cut: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Report how payments, cancellations and corrections since `cut` change the settlement."""
    snapshots = _replay_settlement_refresh(
        Warehouse(spark, warehouse_dir), LandingZone(spark, source_dir), cut
    )
    return diff_snapshots(*snapshots, key=SETTLEMENTS.spec.key).selectExpr(
        *SETTLEMENTS.spec.key,
        "action",
        "old.orders_count AS old_orders",
        "new.orders_count AS new_orders",
        "old.restaurant_reward_sum AS old_reward",
        "new.restaurant_reward_sum AS new_reward",
    )


def refresh_courier_ledger(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cut: datetime = datetime(2024, 2, 3),
) -> DataFrame:
    """Return each courier's payout adjustment for deliveries fetched at or after `cut`."""
    adjustment = col("new.courier_reward_sum") - coalesce_zero("old.courier_reward_sum")
    snapshots = _replay_ledger_refresh(
        Warehouse(spark, warehouse_dir), LandingZone(spark, source_dir), cut
    )
    diff_df = diff_snapshots(*snapshots, key=LEDGER.spec.key)
    return diff_df.filter("new IS NOT NULL").select(
        *LEDGER.spec.key,
        "action",
        "new.orders_count",
        "new.order_processing_fee",
        "new.courier_reward_sum",
        col("old.courier_reward_sum").alias("old_reward"),
        to_money(adjustment).alias("adjustment"),
    )


def publish_marts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    database: str | None = None,
    settlement_cut: datetime = datetime(2024, 3, 1),
    ledger_cut: datetime = datetime(2024, 2, 3),
) -> DataFrame:
    """Publish both marts as of a cutoff and again after a refresh; return the published rows.

    The tables are registered in the catalog's `database`, a new one by default. Because the
    cutoffs differ, each mart is built in a separate warehouse under `warehouse_dir`.
    """
    sources = LandingZone(spark, source_dir)
    root = Warehouse(spark, warehouse_dir).root
    database = database or f"marts_{uuid4().hex}"
    ensure_database(spark, database, f"{root}/catalog")

    def replay_and_publish(
        mart: Mart, replay: Callable[..., Iterator[DataFrame]], cut: datetime
    ) -> str:
        warehouse = Warehouse(spark, f"{root}/{mart.spec.name}")
        for _ in replay(warehouse, sources, cut):
            publish_mart(warehouse.table(mart.spec), database)
        return publish_mart(warehouse.table(mart.spec), database)

    tasks = [
        partial(
            replay_and_publish, SETTLEMENTS, _replay_settlement_refresh, settlement_cut
        ),
        partial(replay_and_publish, LEDGER, _replay_ledger_refresh, ledger_cut),
    ]
    settlements_df, ledger_df = map(spark.table, run_in_parallel(spark, tasks))
    month_start = make_date("settlement_year", "settlement_month", lit(1))
    ledger_df = ledger_df.withColumn("settlement_date", month_start).drop(
        "settlement_year", "settlement_month"
    )

    def to_common_schema(df: DataFrame, mart: Mart, party: str) -> DataFrame:
        renames = {"id": "party_id", "name": "party_name", "reward_sum": "reward_sum"}
        return (
            df.withColumnsRenamed(
                {f"{party}_{suffix}": name for suffix, name in renames.items()}
            )
            .withColumnRenamed("settlement_date", "period_start")
            .select(lit(mart.spec.name).alias("table_name"), "*")
        )

    mart_inputs = [
        (settlements_df, SETTLEMENTS, "restaurant"),
        (ledger_df, LEDGER, "courier"),
    ]
    return union_all(to_common_schema(*args) for args in mart_inputs).select(
        *_PUBLISHED_COLUMNS
    )
