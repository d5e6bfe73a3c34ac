"""Verify SimHash clustering and the Hamming join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    find_connected_components,
    make_documents_df,
    id_order,
    generate_text,
    read_table_rows,
)
from tiffin.llm.frames import stored
from tiffin.llm.hamming import (
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_edges,
)
from tiffin.llm.queries import simhash_components
from tiffin.llm.simhash import find_near_duplicates
from tiffin.llm.unionfind import union_find


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes)),
        2,
    )


def all_pairs_components(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints,
        (p for p in pairs if ((p[0] ^ p[1]) % 2**64).bit_count() <= max_distance),
    )


def brute_force_near_dedup(rows):
    hashed_docs = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = all_pairs_components(
        [fingerprint for _, fingerprint in hashed_docs], 4
    )
    canonical_ids = {}
    for doc_id, fingerprint in sorted(hashed_docs, key=lambda row: id_order(row[0])):
        is_canonical = components[fingerprint] not in canonical_ids
        yield doc_id, fingerprint, canonical_ids.setdefault(
            components[fingerprint], doc_id
        ), is_canonical


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(1).random((3, 50, 6)).cumsum(axis=2) ** 3
    for query_idx, thresholds in enumerate(allocate_thresholds(costs).tolist()):
        candidates = [
            list(ts) for ts in product(range(-1, 5), repeat=3) if sum(ts) == 4 - 3 + 1
        ]
        assert thresholds == min(
            candidates, key=lambda ts: costs[range(3), query_idx, np.add(ts, 1)].sum()
        )


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(2).integers(0, 2, (2000, 64))
    bits[:, [9, 30, 63]] = bits[:, [2]]
    groups = group_correlated_bits(bits.T @ bits, 2000, 3)
    assert sorted(sum(groups, [])) == list(range(64))
    assert any({2, 9, 30, 63} <= set(group) for group in groups)


@pytest.mark.concurrent
@pytest.mark.parametrize(("distance", "partitions"), [(4, None), (4, 2), (3, 8)])
def test_hamming_edges_preserve_components_in_dense_clusters_and_at_max_distance(
    split, distance, partitions
):
    rng = random.Random(distance)

    def flip_random_bits(value, num_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    base_hashes = [rng.getrandbits(64) for _ in range(200)]
    fingerprints = {
        *base_hashes,
        *(
            flip_random_bits(value, distance + n % 2)
            for n, value in enumerate(base_hashes)
        ),
    }
    fingerprints |= {
        flip_random_bits(base_hashes[0], rng.randint(1, 12), range(0, 64, 2))
        for _ in range(700)
    }
    fingerprints = [value - 2**63 for value in fingerprints]
    fingerprints_df = stored(
        split.createDataFrame(zip(fingerprints), "fingerprint BIGINT")
    )
    edges = find_hamming_edges(
        fingerprints_df, distance, partitions, block_size=16
    ).collect()
    assert find_connected_components(fingerprints, edges) == all_pairs_components(
        fingerprints, distance
    )


@pytest.mark.concurrent
def test_union_find_merges_long_chains_incrementally(spark):
    nodes = random.Random(3).sample(range(-100, 100), 120)
    edges = [(a, b) for i, (a, b) in enumerate(zip(nodes, nodes[1:])) if i % 40] + [
        (5, 5)
    ]
    initial_edges_df, new_edges_df = (
        spark.createDataFrame(edges[n::2], "x BIGINT, y BIGINT") for n in (0, 1)
    )
    components = find_connected_components([*nodes, 5], edges)
    assert to_multiset(
        union_find(new_edges_df, union_find(initial_edges_df))
    ) == Counter(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


NEAR_DUPLICATES = [
    (n, f"{generate_text(1, 400)} {generate_text(n, n % 9)}".upper()) for n in range(40)
]


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "rows", [[], [*EDGE_CASE_ROWS, *NEAR_DUPLICATES, (50, "a b")]], ids=["empty", "odd"]
)
def test_near_duplicates_match_brute_force(spark, rows):
    actual = find_near_duplicates(make_documents_df(spark, rows)).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id, row.kept)
        for row in actual
    ) == Counter(brute_force_near_dedup(rows))


@pytest.mark.concurrent
def test_simhash_components_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_near_dedup(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert to_multiset(simhash_components(spark, sample_dir)) == Counter(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id, _ in expected
    )
