"""Test generic operators against Python reference implementations on multi-partition inputs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, combinations, groupby

import pytest
from pyspark.sql.functions import col, expr

from tests.support import parse_ts, collect_sorted_rows
from tiffin.operators import ordered
from tiffin.operators.baskets import frequent_pairs
from tiffin.operators.batches import IdWatermark, TimestampWatermark, next_batch
from tiffin.operators.components import find_component_roots, group_by_shared_values
from tiffin.operators.keys import prefilter_by_keys, number_rows
from tiffin.operators.merge import MergeRule, diff_snapshots, merge
from tiffin.operators.runs import plan_capped_runs

pytestmark = pytest.mark.concurrent

MERGE_RULES = {
    "upsert": MergeRule(("k",), ("seq",)),
    "first wins": MergeRule(("k",), ("seq",), keep="first"),
    "some columns": MergeRule(("k",), ("seq",), update=("a",)),
    "insert only": MergeRule(("k",), ("seq",), keep="first", update=()),
    "update only": MergeRule(("k",), ("seq",), insert=False),
    "with deletes": MergeRule(("k",), ("seq",), delete_where="k > 4"),
}


def reference_merge(target, batch, rule):
    rows_by_key = {row[0]: row for row in target}
    select_version = max if rule.keep == "last" else min
    for key, versions in groupby(
        sorted(batch, key=lambda row: row[0]), key=lambda row: row[0]
    ):
        new = select_version(versions, key=lambda row: row[1])
        old = rows_by_key.get(key)
        if old is None and rule.insert:
            rows_by_key[key] = new
        elif old and rule.update != () and select_version(new[1], old[1]) == new[1]:
            rows_by_key[key] = new if rule.update is None else (*new[:3], old[3])
    batch_keys = {row[0] for row in batch}
    return sorted(
        r
        for k, r in rows_by_key.items()
        if not rule.delete_where or k in batch_keys or k <= 4
    )


@pytest.mark.parametrize("name", MERGE_RULES)
def test_merge_matches_reference_and_is_idempotent(split, name):
    rng, rule = random.Random(name), MERGE_RULES[name]
    sequence = iter(rng.sample(range(1000), 100))

    def make_row(key):
        return (
            key,
            next(sequence),
            rng.choice(["x", "y", None]),
            rng.choice([1, 2, None]),
        )

    target = [make_row(key) for key in range(20)]
    batch = [make_row(rng.choice([12, rng.randrange(10, 30)])) for _ in range(60)] * 2
    schema = "k int, seq int, a string, b int"
    batch_df = split.createDataFrame(batch, schema)
    merged_df = merge(split.createDataFrame(target, schema), batch_df, rule)
    assert collect_sorted_rows(merged_df) == reference_merge(target, batch, rule)
    assert collect_sorted_rows(merge(merged_df, batch_df, rule)) == collect_sorted_rows(
        merged_df
    )


def test_diff_snapshots_uses_null_safe_equality(split):
    old_df = split.createDataFrame([(1, None), (2, None), (3, "a")], "k int, v string")
    new_df = split.createDataFrame([(1, None), (2, ""), (4, None)], "k int, v string")
    actions = [
        action
        for _, action in collect_sorted_rows(
            diff_snapshots(old_df, new_df, ["k"]), "k", "action"
        )
    ]
    assert actions == ["unchanged", "updated", "deleted", "inserted"]


@pytest.mark.parametrize("size", [0, 3, 500])
def test_rows_are_numbered_in_order_without_gaps(split, size):
    df = split.range(size, numPartitions=5).selectExpr("pmod(id * 7919, 1009) AS v")
    values = sorted(n * 7919 % 1009 for n in range(size))
    assert collect_sorted_rows(
        number_rows(df, ["v"], "n", start=2**40), "n", "v"
    ) == [*enumerate(values, start=2**40)]


@pytest.mark.parametrize(("limit", "kept"), [(2, [3, 6]), (1, [3, 4, 5, 6])])
def test_prefilter_keeps_all_matches_with_or_without_broadcast(split, limit, kept):
    keys_df = split.createDataFrame([(3,), (6,), (6,)], "id int")
    assert collect_sorted_rows(prefilter_by_keys(split.range(10), keys_df, limit)) == [
        (n,) for n in kept
    ]


def test_running_columns_span_partition_boundaries(split):
    rng = random.Random(3)
    group_sizes = {"hot": 300, "a": 1, "b": 40, None: 70}
    values = {
        key: rng.choices([None, 1, 5], [61, 1, 1], k=n)
        for key, n in group_sizes.items()
    }
    rows = [(key, t, v) for key, series in values.items() for t, v in enumerate(series)]
    result_df = ordered.with_running_columns(
        split.createDataFrame(rng.sample(rows, len(rows)), "k string, t int, v int"),
        ["k"],
        ["t"],
        total=ordered.running_sum(col("t")),
        known=ordered.last_non_null(col("v")),
        before=ordered.lag_value(col("v")),
        after=ordered.lead_value(col("t")),
    )
    expected = set()
    for key, series in values.items():
        times = range(len(series))
        forward_filled = accumulate(series, lambda acc, value: value or acc)
        columns = (
            times,
            series,
            accumulate(times),
            forward_filled,
            [None, *series],
            [*times[1:], None],
        )
        expected |= {(key, *row) for row in zip(*columns)}
    assert Counter(collect_sorted_rows(result_df)) == Counter(expected)


def test_as_of_join_selects_effective_version(split):
    rng = random.Random(4)
    history = [("a", 10, 1), ("a", 20, None), ("a", 30, 3), ("b", 20, 4)]
    rows = [
        (rng.choice("aaabc"), rng.choice([20, 20, rng.randrange(40)]), n)
        for n in range(200)
    ]
    joined_df = ordered.as_of_join(
        split.createDataFrame(rows, "k string, t int, n int"),
        split.createDataFrame(history, "k string, since int, price int"),
        ["k"],
        at="t",
        since="since",
    )

    def get_price_as_of(key, time):
        return [
            None,
            *(price for k, since, price in history if k == key and since <= time),
        ][-1]

    assert collect_sorted_rows(joined_df) == sorted(
        (k, t, n, get_price_as_of(k, t)) for k, t, n in rows
    )


@pytest.mark.parametrize(
    ("cap", "ties_per_block"), [(7, 1000), (7, 9), (50, 2), (1, 16), (999, 30)]
)
def test_capped_run_plan_matches_sequential_execution(split, cap, ties_per_block):
    rng = random.Random(cap)
    values = [
        rng.choice([40, rng.randrange(150), rng.randrange(150)]) for _ in range(300)
    ]
    expected, remaining = [], sorted(values)
    while remaining:
        upper_bound = remaining[:cap][-1]
        batch_size = sum(value <= upper_bound for value in remaining)
        expected.append((len(expected) + 1, batch_size, upper_bound))
        remaining = remaining[batch_size:]
    df = split.createDataFrame([(value,) for value in values], "v int")
    assert (
        collect_sorted_rows(plan_capped_runs(df, "v", cap, ties_per_block)) == expected
    )


def test_connected_components_of_long_chain_and_random_graph(split):
    rng = random.Random(5)
    chain = rng.sample(range(1000, 1300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *(tuple(rng.choices(range(200), k=2)) for _ in range(120)),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        collect_sorted_rows(
            find_component_roots(split.createDataFrame(edges, "a int, b int"))
        )
        == expected
    )


def test_null_values_do_not_link_members(split):
    rows = [
        ("c", "x"),
        ("b", "x"),
        ("b", "y"),
        ("a", "y"),
        ("d", None),
        ("e", None),
        ("e", "z"),
    ]
    groups_df = group_by_shared_values(
        split.createDataFrame(rows, "m string, v string"), "m", "v"
    )
    assert collect_sorted_rows(groups_df) == [
        *((m, "a", 3) for m in "abc"),
        ("d", "d", 1),
        ("e", "e", 1),
    ]


@pytest.mark.parametrize("support", [1, 3, 5])
def test_frequent_pairs_match_brute_force_counts(split, support):
    rng = random.Random(support)
    baskets = [
        rng.sample(range(40), rng.choice([1, 2, 3, 3, 5, 12])) for _ in range(70)
    ]
    baskets += [list(range(60))] * 3
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    basket_items = [
        (basket, item) for basket, items in enumerate(baskets) for item in items
    ]
    pairs_df = frequent_pairs(
        split.createDataFrame(basket_items, "basket int, item int"), support, 8
    )
    assert collect_sorted_rows(pairs_df) == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n >= support
    )


def test_oversized_basket_generates_no_candidate_pairs(split):
    large_basket_df = split.range(200_000).selectExpr("-1L AS basket", "id AS item")
    small_baskets_df = split.range(400_000).selectExpr(
        "id div 2 AS basket", "id % 200000 AS item"
    )
    pairs_df = frequent_pairs(large_basket_df.union(small_baskets_df), 3)
    assert collect_sorted_rows(
        pairs_df.groupBy(expr("item_b - item_a").alias("gap"), "together").count()
    ) == [(1, 3, 100_000)]


def test_capped_batches_do_not_skip_ties_or_late_arriving_rows(split):
    watermarks = [TimestampWatermark("ts"), IdWatermark("seq", start=None)]
    days = [
        "2021-06-01",
        "2024-01-02",
        "2024-01-02",
        "2024-01-02",
        "2024-01-05",
        "2024-01-03",
    ]

    def read_batch(cursor):
        source_df = split.createDataFrame(
            enumerate(map(parse_ts, days)), "seq bigint, ts timestamp_ntz"
        )
        batch = next_batch(source_df, watermarks, cursor, limit=2)
        return [seq for (seq,) in collect_sorted_rows(batch.rows, "seq")], batch.cursor

    first, cursor = read_batch({})
    second, cursor = read_batch(cursor)
    days += ["2024-01-01", "2024-01-05", "2021-06-02"]
    third, cursor = read_batch(cursor)
    fourth, cursor = read_batch(cursor)
    assert (first, second, third, fourth) == ([1, 2], [3, 4], [5, 6], [7])
    assert read_batch(cursor) == (
        [],
        {"last_loaded_ts": "2024-01-05T00:00:00", "last_loaded_id": 7},
    )


def test_capped_batch_includes_all_new_rows_behind_id_watermark(split):
    source_df = split.range(9).selectExpr(
        "id", "make_timestamp_ntz(2024, 2, 9 - id, 0, 0, 0) AS ts"
    )
    cursor = {"last_loaded_ts": "2024-01-01 00:00:00", "last_loaded_id": 5}
    assert (
        next_batch(
            source_df, [TimestampWatermark("ts"), IdWatermark()], cursor, limit=2
        ).size
        == 6
    )


@pytest.mark.parametrize(("limit", "copies"), [(3, 20), (600_000, 2)])
def test_batch_limit_counts_duplicates_once(split, limit, copies):
    source_df = split.range((limit + 1) * copies).selectExpr(f"id div {copies} AS id")
    first_batch = next_batch(source_df, [IdWatermark()], {}, limit)
    assert (first_batch.size, first_batch.cursor) == (
        limit * copies,
        {"last_loaded_id": limit - 1},
    )
    assert (
        next_batch(source_df, [IdWatermark()], first_batch.cursor, limit).size == copies
    )


@pytest.mark.parametrize(
    "value", [None, "soon", True, 2**63, "2024-02-30 00:00:00", [1]]
)
def test_invalid_cursor_is_treated_as_missing(value):
    cursor = {"last_loaded_id": value, "last_loaded_ts": value}
    assert (
        IdWatermark().stored(cursor) is None
        and TimestampWatermark().stored(cursor) is None
    )
