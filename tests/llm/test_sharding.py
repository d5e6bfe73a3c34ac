"""Verify that k-d tree sharding matches a reference recursive median split."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import accumulate

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    generate_text,
    read_table_rows,
)
from tiffin.llm.queries import balanced_shards
from tiffin.llm.sharding import assign_shards, write_shards
from tiffin.session import scratch_path

pytestmark = pytest.mark.concurrent


def extent(points, axis):
    return max(point[axis] for point in points) - min(point[axis] for point in points)


def recursive_split(points, num_leaves, scales):
    """Partition points by weighted median, returning one list of (x, y, id, size) per leaf."""
    if num_leaves == 1:
        return [points]
    axis = max((0, 1), key=lambda axis: extent(points, axis) / scales[axis])
    points, left_leaves = (
        sorted(points, key=lambda point: (point[axis], point)),
        num_leaves // 2,
    )
    cum_sizes = list(accumulate(point[3] for point in points))
    split_idx = sum(
        (end - p[3] / 2) * num_leaves < cum_sizes[-1] * left_leaves
        for p, end in zip(points, cum_sizes)
    )
    halves = (points[:split_idx], left_leaves), (
        points[split_idx:],
        num_leaves - left_leaves,
    )
    return [leaf for half in halves for leaf in recursive_split(*half, scales)]


def assert_contiguous_slots(assignments):
    shard_sizes = Counter(shard for shard, _ in assignments.elements())
    assert assignments == Counter(
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    )


def test_sharding_by_target_bytes_matches_recursive_split(split):
    rng = random.Random(1)
    points = [
        (rng.random() ** 3, rng.randrange(50), n, rng.randint(1, 99))
        for n in range(400)
    ]
    target_bytes = sum(point[3] for point in points) // 5 + 1
    df = split.createDataFrame(points, "x DOUBLE, shard INT, row INT, weight INT")
    sharded_df = assign_shards(
        df, ["x", "shard"], "weight", "row", target_bytes=target_bytes
    )
    leaves = recursive_split(points, 5, [extent(points, 0), extent(points, 1)])
    assert to_multiset(sharded_df, "row", "shard", "slot") == Counter(
        (point[2], shard, slot)
        for shard, leaf in enumerate(leaves)
        for slot, point in enumerate(sorted(leaf))
    )


def test_shards_are_balanced_with_duplicates_and_nulls(split):
    rows = [("hot", 1.0, 7, 10)] * 200 + [
        (None, None, None, 10),
        ("é", float("nan"), 1, 10),
    ] * 20
    rows.append(("", 0.0, 2, None))
    df = split.createDataFrame(rows, "a STRING, b DOUBLE, id INT, size INT")
    sharded_df = assign_shards(df, ["a", "b"], "size", "id", shards=4)
    assert to_multiset(sharded_df.groupBy("shard").sum("size")) == Counter(
        (n, 600) for n in range(4)
    )
    assert_contiguous_slots(to_multiset(sharded_df, "shard", "slot"))


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.range(0).selectExpr("id", "id AS size")
    assert assign_shards(empty_df, ["id"], "size", "id", shards=2).collect() == []


def test_write_shards_preserves_all_rows(spark):
    rows = [*EDGE_CASE_ROWS, *((n, generate_text(n, 2000)) for n in range(40))]
    output_dir = scratch_path(spark, "kd")
    write_shards(
        make_documents_df(spark, rows), output_dir, ["doc_id"], target_bytes=600_000
    )
    written_df = spark.read.parquet(output_dir)
    assert (
        to_multiset(written_df, "doc_id", "text") == Counter(rows)
        and len(written_df.inputFiles()) == 2
    )
    assert_contiguous_slots(to_multiset(written_df, "shard", "slot"))


def test_balanced_shards_query_distributes_bytes_evenly(spark, sample_dir):
    sharded_df = balanced_shards(spark, sample_dir)
    texts = {
        n: text.encode()
        for n, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    }
    assert to_multiset(
        sharded_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == Counter(
        (n, len(text) + 1, zlib.crc32(text), "bytes", None) for n, text in texts.items()
    )
    shard_bytes = dict(sharded_df.groupBy("shard").sum("size").collect())
    assert sorted(shard_bytes) == list(range(8))
    assert max(shard_bytes.values()) - min(shard_bytes.values()) <= max(
        map(len, texts.values())
    )
    assert_contiguous_slots(to_multiset(sharded_df, "shard", "slot"))
