"""Compare shingle column expressions with Python substring sets, using random synthetic lines."""

from __future__ import annotations

import random
from itertools import product

import pytest

from tests.support import get_physical_plan, collect_sorted_rows
from tiffin.llm import shingles
from tiffin.llm.shingles import (
    LineSimilarityConfig,
    are_similar,
    band_buckets,
    shingle_bitmap,
)

pytestmark = pytest.mark.concurrent


def shingle_set(line, width):
    return {line[i : i + width] for i in range(max(1, len(line) - width + 1))}


def generate_edited_pairs():
    """Return (line, possibly edited copy) pairs, from one character to over a block in length."""
    rng = random.Random(3)
    pairs = [("a", "a\0"), ("\0", "\0\0"), ("ab" * 9, "ab" * 90)]
    for length in [*range(1, 300), 70_000]:
        line = "".join(rng.choices("ab \0é漢😀", k=length))
        offset = rng.randrange(length)
        pairs.append((line, line[:offset] + "x" * rng.randrange(4) + line[offset:]))
    return pairs


@pytest.mark.parametrize("width", [1, 3, 8])
def test_column_expressions_match_reference_shingle_sets(spark, width):
    config = LineSimilarityConfig(shingle_chars=width)
    pairs = generate_edited_pairs()
    result_df = spark.createDataFrame(pairs, "a STRING, b STRING").select(
        "a",
        "b",
        are_similar("a", "b", config),
        *(
            column_fn(name, config)
            for column_fn in (shingle_bitmap, band_buckets)
            for name in "ab"
        ),
    )
    rows = result_df.collect()
    assert len(rows) == len(pairs)
    for line_a, line_b, is_similar, bitmap_a, bitmap_b, buckets_a, buckets_b in rows:
        a = shingle_set(line_a, width)
        b = shingle_set(line_b, width)
        assert is_similar == (5 * len(a & b) >= 4 * len(a | b))
        assert (bitmap_a.shingles, bitmap_b.shingles) == (len(a), len(b))
        hamming_distance = sum(
            ((x ^ y) % 2**64).bit_count() for x, y in zip(bitmap_a[1:], bitmap_b[1:])
        )
        assert hamming_distance <= len(a ^ b) and hamming_distance % 2 == len(a ^ b) % 2
        assert len(buckets_a) == config.bands
        if a == b:
            assert buckets_a == buckets_b
        if not a & b:
            assert not set(buckets_a) & set(buckets_b)


@pytest.mark.parametrize("shared", [50, 80])
def test_band_collision_rate_matches_independent_permutations(spark, shared):
    rng = random.Random(4)
    config = LineSimilarityConfig()
    lines = ["".join(rng.choices("abcdefghij", k=107)) for _ in range(2000)]
    pairs_df = spark.createDataFrame(
        [(line, line[: shared + 7]) for line in lines], ["a", "b"]
    )
    rows = pairs_df.select(
        band_buckets("a", config), band_buckets("b", config)
    ).collect()
    collisions = [x == y for a, b in rows for x, y in zip(a, b)]
    expected_rate = (shared / 100) ** config.band_rows
    assert sum(collisions) / len(collisions) == pytest.approx(expected_rate, abs=0.012)


def test_column_expressions_do_not_use_python_udfs(spark):
    config = LineSimilarityConfig()
    columns = [column_fn("a", config) for column_fn in (shingle_bitmap, band_buckets)]
    pairs_df = spark.range(9).selectExpr("string(id) AS a", "string(-id) AS b")
    assert "Python" not in get_physical_plan(
        pairs_df.select(are_similar("a", "b", config), *columns)
    )


def test_bucket_and_bitmap_tables_match_column_expressions(spark):
    config = LineSimilarityConfig()
    rows = enumerate(line for _, line in generate_edited_pairs())
    lines_df = spark.createDataFrame(list(rows), "line_id BIGINT, line STRING")
    buckets_df = lines_df.select("line_id", band_buckets("line", config))
    assert collect_sorted_rows(
        shingles.build_bucket_table(lines_df, config).drop("size")
    ) == collect_sorted_rows(buckets_df)
    bitmaps_df = lines_df.withColumn("b", shingle_bitmap("line", config))
    assert collect_sorted_rows(
        shingles.build_bitmap_table(lines_df, config)
    ) == collect_sorted_rows(bitmaps_df, "line_id", "b.*")


def test_similarity_counts_distinct_shingles_within_and_across_alphabets(spark):
    line = "".join(random.Random(5).choices("abcdefghij", k=107))
    texts = [
        line[:end] + suffix
        for end in (86, 87, 107)
        for suffix in ("", "é", "😀" * 9, "z" * 500)
    ]
    pairs = list(product([*texts, line * 3, "", "a", "é", "abcdefgh"], repeat=2))
    result_df = spark.createDataFrame(pairs, "a STRING, b STRING").select(
        "a", "b", are_similar("a", "b", LineSimilarityConfig())
    )
    rows = result_df.collect()
    assert len(rows) == len(pairs)
    for line_a, line_b, is_similar in rows:
        a = shingle_set(line_a, 8)
        b = shingle_set(line_b, 8)
        assert is_similar == (5 * len(a & b) >= 4 * len(a | b))
