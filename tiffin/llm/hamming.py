"""Exact Hamming-distance self-join of 64-bit fingerprints using the generalised pigeonhole principle.

Based on Qin et al., "GPH: Similarity Search in Hamming Space" (2018). The bits are split into m
partitions, with thresholds of at least -1 that sum to d - m + 1. Two fingerprints within distance
d then differ by at most the threshold in at least one partition. Any such allocation is correct,
so each fingerprint uses the one that minimises its estimated number of candidates. The estimates
only affect performance and cannot cause false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from tiffin.llm.frames import stored

BITS = 64

# Maximum bit width of each exact histogram used to estimate candidate counts.
_HISTOGRAM_BITS = 11

# Approximate cost of one probe (a shuffled row) relative to verifying one candidate.
_PROBE_COST = 50

# Maximum probes per threshold. Also bounds the size of the broadcast probe mask table.
_MAX_PROBES = 50_000

# Blocks with up to this many pairs are prefiltered in the join, before they reach Python.
_PREFILTER_PAIRS = 64


def _to_bit_matrix(fingerprints: pa.Array) -> np.ndarray:
    raw_bytes = fingerprints.to_numpy().astype("<i8").view(np.uint8)
    return np.unpackbits(raw_bytes, bitorder="little").reshape(-1, BITS)


def _project_bits(matrix: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return matrix[:, bits] @ (1 << np.arange(len(bits)))


def _aggregate_counts(
    fingerprints: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply `count_fn` to the bit matrix of each batch and sum the fixed-shape results."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            counts += count_fn(_to_bit_matrix(batch["fingerprint"])).astype(np.int64)
        yield pa.record_batch({"cell": np.arange(counts.size), "count": counts.ravel()})

    partial_counts = fingerprints.mapInArrow(
        count_partition, "cell BIGINT, count BIGINT"
    )
    totals = np.zeros(shape)
    for cell, total in partial_counts.groupBy("cell").sum("count").collect():
        totals.flat[cell] = total
    return totals


def group_correlated_bits(
    cooccurrence: np.ndarray, count: int, partitions: int
) -> list[list[int]]:
    """Split the bits into groups of near-equal size, greedily adding the most correlated bit.

    `cooccurrence[i, j]` is the number of fingerprints, out of `count`, with both bits set.
    Concentrating skew in a few partitions keeps the others selective, and threshold allocation
    then favours the selective ones.
    """
    means = cooccurrence.diagonal() / count
    stddevs = np.sqrt(means * (1 - means)) + 1e-9
    correlation = np.abs(cooccurrence / count - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    unassigned, groups = list(range(BITS)), []
    for remaining in range(partitions, 0, -1):
        group = []
        for _ in range(len(unassigned) // remaining):
            scores = correlation[np.ix_(unassigned, group or unassigned)].sum(axis=1)
            group.append(unassigned.pop(int(scores.argmax())))
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return each query's minimum-cost thresholds that satisfy the pigeonhole principle.

    `costs[p, q, t + 1]` is the cost of threshold t (from -1 to d) in partition p for query q.
    """
    n_partitions, n_queries, n_options = costs.shape
    min_costs, choices = costs[0], [np.tile(np.arange(n_options), (n_queries, 1))]
    for cost in costs[1:]:
        totals = [
            cost[:, : budget + 1] + min_costs[:, budget::-1]
            for budget in range(n_options)
        ]
        choices.append(np.stack([total.argmin(axis=1) for total in totals], axis=1))
        min_costs = np.stack([total.min(axis=1) for total in totals], axis=1)
    thresholds = np.empty((n_queries, n_partitions), np.int32)
    remaining = np.full(n_queries, n_options - 1)
    for partition in reversed(range(n_partitions)):
        budget = choices[partition][np.arange(n_queries), remaining]
        thresholds[:, partition], remaining = budget - 1, remaining - budget
    return thresholds


def _probe_counts(width: int, distance: int) -> list[int]:
    """Return the probe count for each allowed threshold, from 0, in a `width`-bit partition."""
    counts = accumulate(comb(width, radius) for radius in range(distance + 1))
    return [count for count in counts if count <= _MAX_PROBES]


def _compute_thresholds(
    fingerprints: DataFrame, count: int, groups: list[list[int]], distance: int
) -> Column:
    """Compute each fingerprint's thresholds from histograms of every partition's bit slices."""
    slices = [
        (partition, bits)
        for partition, group in enumerate(groups)
        for bits in np.array_split(group, -(-len(group) // _HISTOGRAM_BITS))
    ]
    n_bins = 1 << _HISTOGRAM_BITS

    def build_histograms(matrix: np.ndarray) -> np.ndarray:
        return np.stack(
            [np.bincount(_project_bits(matrix, b), minlength=n_bins) for _, b in slices]
        )

    # fractions[s, v, r]: the fraction of fingerprints whose slice s is at distance r from v.
    fractions = np.zeros((len(slices), n_bins, distance + 1))
    fractions[..., 0] = (
        _aggregate_counts(fingerprints, build_histograms, fractions.shape[:2]) / count
    )
    for bit in range(_HISTOGRAM_BITS):
        fractions[..., 1:] += fractions[:, np.arange(n_bins) ^ (1 << bit), :-1]

    @arrow_udf("ARRAY<INT>")
    def select_thresholds(batch: pa.Array) -> pa.Array:
        matrix = _to_bit_matrix(batch)
        estimates = np.zeros((len(groups), len(batch), distance + 1))
        estimates[..., 0] = count
        for table, (partition, bits) in zip(fractions, slices):
            slice_fractions = table[_project_bits(matrix, bits)]
            previous = estimates[partition].copy()
            for radius in range(distance + 1):
                terms = slice_fractions[:, : radius + 1] * previous[:, radius::-1]
                estimates[partition, :, radius] = terms.sum(axis=1)
        costs = np.full((len(groups), len(batch), distance + 2), np.inf)
        costs[..., 0] = 0
        for partition, group in enumerate(groups):
            probes = np.array(_probe_counts(len(group), distance))
            candidates = estimates[partition, :, : len(probes)].cumsum(axis=1)
            costs[partition, :, 1 : len(probes) + 1] = candidates + _PROBE_COST * probes
        return pa.array(allocate_thresholds(costs).tolist(), pa.list_(pa.int32()))

    return select_thresholds("fingerprint")


def _bit_mask(bits: Sequence[int]) -> int:
    """Return the signed 64-bit integer with only the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def _build_probe_masks(groups: list[list[int]], distance: int) -> pa.Table:
    rows = [
        {"part": partition, "radius": radius, "flip": _bit_mask(bits)}
        for partition, group in enumerate(groups)
        for radius in range(len(_probe_counts(len(group), distance)))
        for bits in combinations(group, radius)
    ]
    return pa.Table.from_pylist(rows)


def find_spanning_edges(
    queries: np.ndarray, members: np.ndarray, distance: int
) -> np.ndarray:
    """Return edges with the same connected components as all query-member pairs within `distance`.

    The result has fewer edges than there are fingerprints.
    """
    nodes = np.concatenate([queries, members])
    pair_distances = np.bitwise_count((queries[:, None] ^ members).view(np.uint64))
    left, right = np.nonzero(pair_distances <= distance)
    right = right + len(queries)
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((ancestors := roots[roots]) != roots).any():
            roots = ancestors
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def _verify_candidates(block_pairs: DataFrame, distance: int) -> DataFrame:
    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                find_spanning_edges(
                    queries.values.to_numpy(), members.values.to_numpy(), distance
                )
                for queries, members in zip(batch["queries"], batch["members"])
            ]
            yield pa.record_batch(dict(zip("ab", np.concatenate(edges, axis=1))))

    # Every pair is found in both directions, so checking only q < m is sufficient.
    candidates = block_pairs.filter(
        f"size(queries) * size(members) > {_PREFILTER_PAIRS} OR exists(queries,"
        f" q -> exists(members, m -> q < m AND bit_count(q ^ m) <= {distance}))"
    )
    return candidates.select("queries", "members").mapInArrow(
        emit_edges, "a BIGINT, b BIGINT"
    )


def find_hamming_edges(
    fingerprints: DataFrame,
    distance: int,
    partitions: int | None = None,
    block_size: int = 256,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs within `distance`.

    `fingerprints` must be materialized and hold distinct `fingerprint` values. By default, the
    number of bit partitions gives each a key space about as large as the fingerprint count, or
    21 bits if that is larger. Fingerprints with the same value in a partition are salted into
    blocks of about `block_size`. Blocks are probed independently, so a hot key is spread
    across tasks.
    """
    fingerprints = fingerprints.select("fingerprint")
    count = max(1, fingerprints.count())
    partitions = partitions or max(
        round(BITS / max(21, count.bit_length())), distance // 3 + 1
    )
    cooccurrence = _aggregate_counts(
        fingerprints, lambda bits: bits.T.astype(float) @ bits, (BITS, BITS)
    )
    groups = group_correlated_bits(cooccurrence, count, partitions)
    if sum(len(_probe_counts(len(group), distance)) for group in groups) <= distance:
        raise ValueError(
            f"a distance of {distance} needs more than {partitions} partitions"
        )

    fingerprint = col("fingerprint")
    join_keys = ["part", "value"]
    masked_values = array(
        *(fingerprint.bitwiseAND(_bit_mask(group)) for group in groups)
    )
    hot_keys = stored(
        fingerprints.select(posexplode(masked_values).alias(*join_keys))
        .groupBy(*join_keys)
        .agg(ceil(F.count("*") / block_size).alias("blocks"))
        .filter("blocks > 1")
    )
    block_count = coalesce("blocks", lit(1))
    entry = struct(fingerprint, col("thresholds")[col("part")].alias("threshold"))
    blocks = stored(
        fingerprints.withColumn(
            "thresholds", _compute_thresholds(fingerprints, count, groups, distance)
        )
        .select("*", posexplode(masked_values).alias(*join_keys))
        .join(hot_keys, join_keys, "left")
        .groupBy(*join_keys, pmod(xxhash64(fingerprint), block_count).alias("block"))
        .agg(collect_list(entry).alias("entries"))
    )
    probe_masks = fingerprints.sparkSession.createDataFrame(
        _build_probe_masks(groups, distance)
    )
    probes = (
        blocks.withColumn("radius", explode(lit(list(range(distance + 1)))))
        .filter("radius <= array_max(entries.threshold)")
        .withColumn(
            "queries", expr("filter(entries, e -> e.threshold >= radius).fingerprint")
        )
        .join(broadcast(probe_masks), ["part", "radius"])
        .selectExpr("part", "value ^ flip AS value", "queries")
        .join(hot_keys, join_keys, "left")
        .withColumn("block", explode(sequence(lit(0), block_count - 1)))
    )
    index = blocks.selectExpr(*join_keys, "block", "entries.fingerprint AS members")
    return _verify_candidates(
        probes.join(index.hint("shuffle_hash"), [*join_keys, "block"]), distance
    )
