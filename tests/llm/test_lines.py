"""Test fuzzy line deduplication against exact all-pairs Jaccard similarity."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    find_connected_components,
    make_documents_df,
    id_order,
    generate_text,
    read_table_rows,
)
from tiffin.llm.lines import LineSimilarityConfig, remove_similar_lines
from tiffin.llm.queries import deduplicated_lines

pytestmark = pytest.mark.concurrent


def find_similar_pairs(lines):
    """Return all pairs of lines with a Jaccard similarity of at least 0.8.

    Uses prefix filtering: similar lines must share one of their rarest 20% of shingles.
    """
    shingle_sets = {
        line: {line[i : i + 8] for i in range(max(1, len(line) - 7))} for line in lines
    }
    frequency = Counter(
        shingle for shingles in shingle_sets.values() for shingle in shingles
    )
    lines_by_shingle = defaultdict(list)
    for line, shingles in shingle_sets.items():
        for shingle in sorted(shingles, key=lambda s: (frequency[s], s))[
            : len(shingles) // 5 + 1
        ]:
            lines_by_shingle[shingle].append(line)
    candidates = {
        pair for group in lines_by_shingle.values() for pair in combinations(group, 2)
    }
    return [
        (a, b)
        for a, b in candidates
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]


def brute_force_line_dedup(rows):
    lines = {
        line
        for _, text in rows
        for line in (text or "").split("\n")
        if line.encode().strip()
    }
    components = find_connected_components(lines, find_similar_pairs(lines))
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: id_order(row[0])):
        doc_lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in [] if (doc_id, text) in seen else doc_lines:
            if line not in components or components[line] not in seen:
                retained_lines.append(line)
                seen.add(components.get(line))
        seen.add((doc_id, text))
        yield doc_id, None if text is None else "\n".join(retained_lines), len(
            doc_lines
        ), len(doc_lines) - len(retained_lines)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, "only line")],
        [*EDGE_CASE_ROWS, (1, "a\n\na\nb\n"), (2, generate_text(903, 69_000))],
    ],
    ids=["empty", "single", "odd"],
)
def test_edge_cases_match_brute_force(spark, rows):
    assert to_multiset(remove_similar_lines(make_documents_df(spark, rows))) == Counter(
        brute_force_line_dedup(rows)
    )


def test_finds_non_pivot_pairs_in_large_lsh_buckets(split):
    rng = random.Random(1)
    common_prefix = generate_text(0, 40, "de")
    lines = [
        f"{common_prefix} {generate_text(n % 150, rng.randint(8, 40))}"
        for n in range(600)
    ]
    rows = [(n, "\n".join(lines[n::200])) for n in range(200)]
    expected = Counter(brute_force_line_dedup(rows))
    assert 100 < sum(row[3] for row in expected) < 500
    result_df = remove_similar_lines(
        make_documents_df(split, rows), LineSimilarityConfig(bands=8, band_rows=1)
    )
    assert to_multiset(result_df) == expected


def test_high_recall_at_threshold_and_no_matches_below(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("abcdefghé😀", k=107)) for _ in range(1000)]
    rows = [(n, f"{text}\n{text[: 87 - n % 2]}") for n, text in enumerate(texts)]
    result_df = remove_similar_lines(make_documents_df(spark, rows))
    removed_counts = dict(
        result_df.groupBy(result_df["doc_id"] % 2).sum("n_removed").collect()
    )
    assert removed_counts[0] >= 0.985 * 500 and removed_counts[1] == 0


def test_query_matches_brute_force(spark, sample_dir):
    expected = Counter(
        brute_force_line_dedup(
            read_table_rows(sample_dir, "documents", "doc_id", "text")
        )
    )
    assert to_multiset(deduplicated_lines(spark, sample_dir)) == expected
