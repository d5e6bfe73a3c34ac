"""Verify that cached token counts match the tokenizer libraries and each text is encoded once."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import lower
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    read_table_rows,
)
from tests.support import collect_sorted_rows
from tiffin.llm.queries import cached_token_counts
from tiffin.llm.token_counts import count_tokens
from tiffin.llm.tokenizing import Vocabulary
from tiffin.session import scratch_path

pytestmark = pytest.mark.concurrent


def expected_token_counts(vocab_name, rows):
    content = Vocabulary.read(vocab_name).content
    texts = [text or "" for _, text in rows]
    if vocab_name.endswith(".model"):
        encoded = SentencePieceProcessor(model_proto=content).encode(texts)
    else:
        encoded = Tokenizer.from_buffer(content).encode_batch(
            texts, add_special_tokens=False
        )
    return [
        (row[0], len(text.encode()), len(ids))
        for row, text, ids in zip(rows, texts, encoded)
    ]


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("piece_bpe_32k.model", EDGE_CASE_ROWS),
        ("byte_bpe_50k.json", EDGE_CASE_ROWS),
        ("word_bpe_49k.json", EDGE_CASE_ROWS),
        ("piece_bpe_32k.model", []),
    ],
)
def test_count_tokens_handles_edge_cases(spark, name, rows):
    cache_dir = scratch_path(spark, "cache")
    counts_df = count_tokens(
        make_documents_df(spark, rows), Vocabulary.read(name), cache_dir
    )
    assert to_multiset(counts_df) == Counter(expected_token_counts(name, rows))


def test_encodes_only_distinct_cache_misses_per_tokenizer(spark):
    cache_dir = scratch_path(spark, "cache")

    def encode_and_get_cache_size(vocab_name, texts, **options):
        count_tokens(
            make_documents_df(spark, enumerate(texts)),
            Vocabulary.read(vocab_name),
            cache_dir,
            **options,
        )
        return spark.read.parquet(cache_dir).count()

    assert encode_and_get_cache_size("piece_bpe_32k.model", ["a", "a", None, ""]) == 2
    assert encode_and_get_cache_size("piece_bpe_32k.model", ["a", "b", "b"]) == 3
    assert (
        encode_and_get_cache_size("piece_bpe_32k.model", ["A", "B"], normalize=lower)
        == 3
    )
    assert encode_and_get_cache_size("byte_bpe_50k.json", ["a"]) == 4


def test_uses_cached_count_despite_duplicate_entries(spark):
    cache_dir = scratch_path(spark, "cache")
    vocabulary = Vocabulary.read("piece_bpe_32k.model")
    # Seed a fake count so that a matching result proves a cache hit.
    entries_df = spark.range(2).selectExpr(
        "unhex(sha2('a', 256)) AS digest", "99L AS n_tokens"
    )
    entries_df.write.parquet(f"{cache_dir}/tokenizer={vocabulary.version_digest()}")
    assert collect_sorted_rows(
        count_tokens(make_documents_df(spark, [(1, "a")]), vocabulary, cache_dir)
    ) == [(1, 1, 99)]


def test_cached_token_counts_query_covers_all_documents(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert to_multiset(cached_token_counts(spark, sample_dir)) == Counter(
        (*row, row[2] > 4096)
        for row in expected_token_counts("piece_bpe_32k.model", rows)
    )
