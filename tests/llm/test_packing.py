"""Test packing plans against exhaustive search and packed tokens against the reference tokenizer."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import batched, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    generate_text,
    read_table_rows,
)
from tiffin.llm.configurations import (
    solve_bounded_knapsack,
    best_fit_decreasing,
    plan_sequences,
)
from tiffin.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tiffin.llm.queries import packed_sequences, build_packing_manifest
from tiffin.llm.tokenizing import Vocabulary, pack_ids


@cache
def load_vocabulary():
    return Vocabulary.read("byte_bpe_50k.json")


@cache
def load_tokenizer():
    return Tokenizer.from_buffer(load_vocabulary().content)


@cache
def cached_encoder():
    return load_vocabulary().encoder()


def get_token_ids(text):
    return load_tokenizer().encode(text or "", add_special_tokens=False).ids


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = [*get_token_ids(text), 2]
        start = 0
        piece_index = 0
        while start < len(ids):
            length = (len(ids) - start) % capacity or capacity
            yield doc_id, piece_index, start, length, pack_ids(
                ids[start : start + length]
            )
            start = start + length
            piece_index = piece_index + 1


def get_sequence_lengths(packed_df):
    sequence_lengths = defaultdict(int)
    offsets_df = packed_df.select("sequence_id", "offset", "length")
    for sequence_id, offset, length in sorted(offsets_df.collect()):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


FRAGMENTS = [
    *" \n\t\u00a0\u2003\x1c\x85aé1.😀",
    "  ",
    "'s",
    "'",
    "the",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text())
def test_fast_encoder_matches_reference_tokenizer(text):
    assert cached_encoder()(text) == pack_ids(get_token_ids(text))


def test_encoders_agree_on_unicode_character_classes():
    code_points = [code for code in range(0x33500) if not 0xD800 <= code < 0xE000]
    for batch in batched(map(chr, code_points), 500):
        text = "".join(f"{char}'s" for char in batch)
        assert cached_encoder()(text) == pack_ids(get_token_ids(text)), ascii(batch[0])
    whitespace_text = "".join(
        f"a\n\n{char}b{char}{char}\n" for char in map(chr, range(0x3100))
    )
    assert cached_encoder()(whitespace_text) == pack_ids(get_token_ids(whitespace_text))


@pytest.mark.parametrize("unit", [" ", "\n", "a", "ab1", "="])
def test_encodes_long_repetitive_text(unit):
    text = unit * 200_000 + "x"
    assert cached_encoder()(text) == pack_ids(get_token_ids(text))


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 20), st.integers(0, 3)), min_size=6, max_size=6)
)
def test_bounded_knapsack_matches_exhaustive_search(items):
    prices, limits = np.array([(0, 0), *items, (1, 1)], float).T
    optimal_value = max(
        prices @ copies
        for copies in product(*(range(int(limit) + 1) for limit in limits))
        if sum(length * n for length, n in enumerate(copies)) <= 7
    )
    solution = solve_bounded_knapsack(prices, limits, core=7)
    assert sum(prices[length] * copies for length, copies in solution) == optimal_value
    assert all(copies <= limits[length] for length, copies in solution)


@settings(deadline=None, max_examples=60)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_preserves_length_histogram(histogram):
    planned_counts = Counter()
    for configuration, count in plan_sequences(histogram, 30).items():
        assert (
            count > 0
            and 0 < sum(length * copies for length, copies in configuration) <= 30
        )
        for length, copies in configuration:
            planned_counts[length] += copies * count
    assert planned_counts == histogram


def test_planner_finds_optimum_missed_by_best_fit():
    histogram = {520: 6000, 272: 6000, 264: 6000, 240: 12000}
    assert best_fit_decreasing({}, histogram, 1024).total() == 11_000
    assert plan_sequences(histogram, 1024).total() == 9_000


@pytest.mark.parametrize("length", [None, 0, 31])
def test_rejects_invalid_lengths(length):
    with pytest.raises(ValueError, match="1 to 30 tokens"):
        plan_sequences({length: 1}, 30)


@pytest.mark.concurrent
def test_edge_case_rows_round_trip_through_packing(split):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(n, n)) for n in range(60)),
        (60, " a" * 63),
        (61, " a" * 64),
    ]
    pieces_df = split_into_pieces(
        make_documents_df(split, rows), load_vocabulary(), capacity=64, end_id=2
    )
    packed_df = pack_pieces(pieces_df, 64)
    expected = list(expected_pieces(rows, 64))
    assert to_multiset(packed_df, *pieces_df.columns) == Counter(expected)
    assert max(get_sequence_lengths(packed_df)) == 64

    unpacked = Counter(
        (doc_id, row.ids[4 * start : 4 * end])
        for row in assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 64])
    )
    assert unpacked == Counter((piece[0], piece[-1]) for piece in expected)


@pytest.mark.concurrent
def test_empty_input_produces_empty_manifest(spark):
    assert build_packing_manifest(make_documents_df(spark, [])).collect() == []


@pytest.mark.concurrent
def test_query_padding_is_under_one_percent(spark, sample_dir):
    packed_df = packed_sequences(spark, sample_dir)
    expected = expected_pieces(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), 1024
    )
    assert to_multiset(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == Counter((*piece, zlib.crc32(ids)) for *piece, ids in expected)
    lengths = get_sequence_lengths(packed_df)
    assert max(lengths) <= 1024 and sum(lengths) > 0.99 * 1024 * len(lengths)
