"""Check that approximate reports match exact results within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tests.support import run_query, collect_sorted_rows
from tiffin.reports import sketches

pytestmark = pytest.mark.concurrent
parametrize_datasets = pytest.mark.parametrize("tables", ["large", "awkward"])


@parametrize_datasets
def test_distinct_customers(spark, folders, tables):
    source_dir = folders[tables]
    exact = run_query(
        source_dir,
        """SELECT restaurant.id AS id, coalesce(month, 'all') AS period,
            count(DISTINCT order_user.id) AS n
        FROM (SELECT *, strftime(order_date, '%Y-%m') AS month FROM order_docs)
        WHERE restaurant.id IS NOT NULL AND order_user.id IS NOT NULL AND month IS NOT NULL
        GROUP BY restaurant.id, ROLLUP (month)""",
    ).to_pylist()
    result = sketches.approx_restaurant_customers(spark, source_dir).collect()
    estimates = {(row.restaurant_id, row.period): row.customers for row in result}
    errors = [(abs(estimates[r["id"], r["period"]] - r["n"]), r["n"]) for r in exact]
    assert len(result) == len(exact)
    assert all(error <= max(0.05 * n, 2) for error, n in errors)


@parametrize_datasets
def test_delivery_time_quantiles(spark, folders, tables):
    source_dir = folders[tables]
    exact = run_query(
        source_dir,
        """-- uses: fact_deliveries
        SELECT restaurant_id, list_sort(list(floor(epoch(delivery_ts - order_ts)))) AS seconds
        FROM fact_deliveries JOIN dim_orders USING (order_key)
        WHERE delivery_ts >= order_ts GROUP BY 1""",
    )
    durations = dict(zip(*exact.to_pydict().values()))
    result = sketches.approx_delivery_time_quantiles(spark, source_dir).collect()
    assert len(result) == len(durations)
    for restaurant_id, n, *quantiles in result:
        seconds = durations[restaurant_id]
        assert n == len(seconds) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(seconds, value) + 1, bisect_right(seconds, value) + 1
            )
            assert any(abs(rank - probability * n) <= 0.001 * n + 1 for rank in ranks)


@parametrize_datasets
def test_frequent_products(spark, folders, tables):
    source_dir = folders[tables]
    exact = run_query(
        source_dir,
        "SELECT product_id, count(*) FROM ({payment_lines}) WHERE product_id NOT NULL GROUP BY 1",
    )
    line_counts = dict(zip(*exact.to_pydict().values()))
    total = sum(line_counts.values())
    result = sketches.approx_frequent_products(spark, source_dir).collect()
    assert {row.product_id for row in result} >= {
        p for p, n in line_counts.items() if n >= total / 1000
    }
    for product_id, estimate, total_lines in result:
        assert total_lines == total
        assert (
            abs(estimate - line_counts[product_id])
            <= total / 2000
            <= line_counts[product_id]
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = (
        "CASE WHEN id % 100 = 1 THEN -1 WHEN id % 250 = 2 THEN -2 ELSE id END AS v"
    )
    df = spark.range(500_000, numPartitions=8).selectExpr(value_expr)
    ((heavy_hitter, estimate, total),) = collect_sorted_rows(
        sketches.find_heavy_hitters(df, "v", share=0.01)
    )
    assert (heavy_hitter, total) == (-1, 500_000) and abs(estimate - 5_000) <= 1_250
