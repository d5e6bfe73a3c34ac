"""Test that winnowing finds the same passages as a brute-force comparison of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text, run_sql
from tests.support import assert_same_rows
from tiffin.llm.decontamination import find_contamination
from tiffin.llm.definitions import BENCHMARK_CONTAMINATION_SQL
from tiffin.llm.queries import benchmark_contamination

pytestmark = pytest.mark.concurrent


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(rows, items, window):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window, 0) + bool(words)):
            item_ids_by_ngram.setdefault(words[start : start + window], set()).add(
                item_id
            )
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for width in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - width + 1):
                if words[start : start + width] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids_by_ngram[words[start : start + width]]
        sorted_ids = tuple(sorted(map(str, matched_ids - {None})))
        yield doc_id, len(words), frozenset(hit_positions), sorted_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def assert_matches_brute_force(spark, rows, items, window=13):
    benchmark_df = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    actual = Counter()
    for row in find_contamination(
        make_documents_df(spark, rows), benchmark_df, window
    ).collect():
        hit_positions = frozenset(
            i for span in row.spans for i in range(span["first"], span["last"] + 1)
        )
        assert row.n_hit == len(hit_positions)
        actual[
            row.doc_id,
            row.n_words,
            hit_positions,
            tuple(row["items"]),
            row.contaminated,
        ] += 1
    assert actual == Counter(brute_force_contamination(rows, items, window))


@pytest.mark.parametrize("window", [1, 2, 6, 13])
def test_repetitive_texts_and_items_of_varying_length(split, window):
    rng = random.Random(window)

    def random_text(num_words):
        separators = rng.choices([" ", ", ", "\n", "_"], k=num_words)
        return "".join(rng.choice("aAb") + separator for separator in separators)

    rows = [(n, random_text(n)) for n in range(150)] + [(150, "a " * 40)]
    items = [(n, random_text(n)) for n in range(5, 40)] + [(40, "a " * 13)]
    assert_matches_brute_force(split, rows, items, window)


def test_edge_case_documents_and_benchmark_items(spark):
    items = [
        (1, generate_text(904)[:200]),
        (1, generate_text(905)),
        (None, generate_text(906)),
        (10, " ".join(generate_text(903, 70_000).split()[-13:])),
        (2, "CODE\u00a0ΣΑΣ"),
        (3, "😀 漢字 endoftext"),
        (4, "ünï"),
        (5, "?!"),
        (6, None),
    ]
    assert_matches_brute_force(spark, EDGE_CASE_ROWS, items)


def test_overlap_threshold_and_window_size_boundaries(spark):
    item = [f"w{n}" for n in range(13)]
    rows = [
        (1, item + ["x"] * 247),
        (2, item + ["x"] * 248),
        (3, item[:12]),
        (4, item[1:]),
    ]
    assert_matches_brute_force(
        spark, [(n, " ".join(words)) for n, words in rows], [(7, " ".join(item))]
    )


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_tables(spark, rows, items):
    assert_matches_brute_force(spark, rows, items)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, BENCHMARK_CONTAMINATION_SQL)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_contamination(spark, sample_dir), expected)
