"""Physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from tests.support import get_physical_plan
from tiffin.operators.conform import conform
from tiffin.operators.keys import join_dimension, salted_join
from tiffin.operators.merge import last_per_key
from tiffin.plans.cursors.jobs import next_batch_by_id, scan_relational
from tiffin.plans.marts.figures import build_ledger_rows, build_settlement_rows
from tiffin.plans.model.loads import PRODUCTS, PUBLISHED_MODEL
from tiffin.plans.model.views import SourceModel, StoredModel
from tiffin.plans.staging.jobs import normalize_payloads
from tiffin.quality.audits import reconcile_order_totals
from tiffin.quality.checks import check_foreign_keys
from tiffin.sources.landing import LandingZone
from tiffin.warehouse import loader
from tiffin.warehouse.catalog import DM_PRODUCTS, DM_RESTAURANTS
from tiffin.warehouse.loader import resolve_links


def test_cursor_predicates_are_pushed_down(spark, sample_dir):
    plan = get_physical_plan(scan_relational(spark, sample_dir))
    assert re.search(r"PushedFilters:.*GreaterThan\(id,", plan)
    plan = get_physical_plan(next_batch_by_id(spark, sample_dir))
    assert (
        "EqualTo(event_type,bonus_transaction)" in plan
        and "TakeOrderedAndProject" in plan
    )


@pytest.mark.parametrize(
    ("mart_rows", "parses"), [(build_settlement_rows, 1), (build_ledger_rows, 2)]
)
def test_marts_prune_columns_and_parse_each_scan_once(
    spark, sample_dir, set_conf, mart_rows, parses
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(mart_rows(SourceModel(LandingZone(spark, sample_dir))))
    assert plan.count("parseJson") == parses
    assert not any("note" in schema for schema in re.findall(r"ReadSchema: .*", plan))
    assert not re.search("Python|Cartesian|Broadcast|SinglePartition", plan)


@pytest.mark.parametrize(
    ("job", "order_scans", "parses"),
    [(reconcile_order_totals, 1, 3), (check_foreign_keys, 3, 1)],
)
def test_audits_avoid_redundant_order_scans_and_json_parsing(
    spark, sample_dir, job, order_scans, parses
):
    plan = get_physical_plan(job(spark, sample_dir))
    assert (plan.count("order_docs.parquet"), plan.count("parseJson")) == (
        order_scans,
        parses,
    )


def test_only_edge_case_payloads_fall_back_to_python_udf(spark, sample_dir):
    plan = get_physical_plan(normalize_payloads(spark, sample_dir))
    native_plan, fallback_plan = plan.split("\n\n")[0].split("ArrowEvalPython")
    assert (
        "Generate" in native_plan
        and "Filter" in fallback_plan
        and plan.count("parseJson") == 2
    )


def test_last_per_key_uses_partial_aggregation_before_shuffle(spark):
    plan = get_physical_plan(
        last_per_key(spark.range(9).withColumn("k", col("id") % 2), ["k"], ["id"])
    )
    assert "partial_max_by" in plan and "Window" not in plan


SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def test_model_load_and_read_use_skew_join_for_hot_restaurant_key(
    spark, set_conf, warehouse
):
    set_conf(SKEW_JOIN_CONF)

    def append_to_table(spec, df):
        warehouse.table(spec).append(conform(df, spec.stored_columns))

    append_to_table(
        DM_RESTAURANTS, spark.range(1_000).selectExpr("id", "id AS restaurant_id")
    )
    products_df = spark.range(90_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS product_id", "if(id % 9 = 0, id % 1000, 0) AS restaurant_id"
    )
    for _ in range(2):
        append_to_table(DM_PRODUCTS, products_df)
    warehouse.cursors.save({PUBLISHED_MODEL: {"dm_restaurants": 1, "dm_products": 2}})
    natural_keys_df = conform(
        products_df, {"product_id": "string", "restaurant_id": "string"}
    )
    for joined_df in (
        resolve_links(warehouse, PRODUCTS, natural_keys_df),
        StoredModel(warehouse).products,
    ):
        totals_df = joined_df.agg(F.max("product_id"), count("*"))
        totals_df.collect()
        assert "skew=true" in get_physical_plan(totals_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_dimension_join_splits_skewed_partition(spark, set_conf, how):
    set_conf(SKEW_JOIN_CONF)
    skewed_df = spark.range(100_000, numPartitions=8).selectExpr(
        "id", "if(id % 9 = 0, id, 0) AS k"
    )
    dimension_df = spark.range(1_000).groupBy(col("id").alias("k")).count()
    totals_df = join_dimension(skewed_df, dimension_df, "k", how).groupBy("k").sum("id")
    totals_df.collect()
    assert "skew=true" in get_physical_plan(totals_df)


def test_salted_join_distributes_hot_key_without_aqe(spark, set_conf):
    set_conf(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_df = spark.range(6000).selectExpr("id", "if(id % 2 = 0, 0, id) AS k")
    joined_df = salted_join(skewed_df, spark.range(6000).toDF("k"), "k", "id")
    partition_sizes = dict(joined_df.groupBy(spark_partition_id()).count().collect())
    assert sum(partition_sizes.values()) == 6000 and max(partition_sizes.values()) < 750


def test_restaurant_lookup_shuffles_only_above_broadcast_limit(
    spark, set_conf, warehouse, monkeypatch
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "1"})
    keys_df = spark.range(100).selectExpr("string(id) AS restaurant_id")
    warehouse.table(DM_RESTAURANTS).upsert(conform(keys_df, DM_RESTAURANTS.columns))
    assert "hashpartitioning" not in get_physical_plan(
        resolve_links(warehouse, PRODUCTS, keys_df)
    )
    monkeypatch.setattr(loader, "MAX_BROADCAST_ROWS", 99)
    assert "Broadcast" not in get_physical_plan(
        resolve_links(warehouse, PRODUCTS, keys_df)
    )
