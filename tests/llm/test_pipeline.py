"""Test that each pipeline stage drops exactly the rows it is meant to filter out."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    to_multiset,
    make_documents_df,
    generate_text,
)
from tests.support import collect_sorted_rows
from tiffin.session import scratch_path

pytestmark = pytest.mark.concurrent

CLEAN_ROWS = [
    (n, generate_text(n, 600, lang), lang) for n, lang in enumerate([*SYLLABLES] * 10)
]
DIRTY_ROWS = [
    (100, "12345 ?!", "en"),
    (101, CLEAN_ROWS[0][1].replace(" ", "\n "), "en"),
    (102, CLEAN_ROWS[3][1].upper() + " the", "en"),
    (103, f"{generate_text(103)} {generate_text(905)}", "en"),
]


def write_source_tables(spark, rows):
    data_dir = scratch_path(spark, "tables")
    make_documents_df(spark, rows, "lang").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame(
        [(1, generate_text(905))], "item_id BIGINT, text STRING"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return data_dir


@pytest.mark.parametrize(
    ("rows", "kept"), [(CLEAN_ROWS + DIRTY_ROWS, CLEAN_ROWS), ([], [])]
)
def test_only_clean_documents_are_packed(spark, rows, kept):
    packed_df = corpus_pipeline.run(spark, write_source_tables(spark, rows))
    assert collect_sorted_rows(packed_df.filter("piece = 0"), "doc_id") == [
        row[:1] for row in kept
    ]


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("language_id", [0, 1, 2, 9]),
        ("exact_dedup", [1, 5, 7, 9]),
        ("simhash_near_dedup", [1, 2, 5, 7, 9]),
        ("benchmark_decontamination", [6]),
    ],
)
def test_filters_drop_expected_edge_case_rows_and_preserve_schema(
    spark, stage, dropped
):
    rows = [*((*row, None) for row in EDGE_CASE_ROWS[:-1]), *CLEAN_ROWS]
    docs = make_documents_df(spark, rows, "lang")
    filtered_df = dict(corpus_pipeline.STAGES)[stage](
        spark, docs, write_source_tables(spark, [])
    )
    assert filtered_df.dtypes == docs.dtypes
    assert to_multiset(filtered_df, "doc_id", "text", "lang") == Counter(
        row for i, row in enumerate(rows) if i not in dropped
    )
