"""Test language identification on held-out documents and edge-case texts."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql.functions import coalesce, when

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    to_multiset,
    make_documents_df,
    generate_text,
    read_table_rows,
)
from tiffin.llm.language import detect_language, train_dictionaries
from tiffin.llm.queries import document_languages, is_held_out, read_table
from tiffin.session import scratch_path

pytestmark = pytest.mark.concurrent

LABELLED = [
    (n, generate_text(n, 200, lang), lang) for n in range(30) for lang in SYLLABLES
]


def collect_predictions(spark, texts, dictionaries, **options):
    prediction_col = detect_language("text", dictionaries, **options)
    rows = (
        make_documents_df(spark, enumerate(texts))
        .select("doc_id", prediction_col)
        .collect()
    )
    return [tuple(prediction) for _, prediction in sorted(rows)]


def test_held_out_accuracy_without_label_leakage(spark, sample_dir):
    true_labels = dict(read_table_rows(sample_dir, "documents", "doc_id", "lang"))
    result_df = document_languages(spark, sample_dir)
    rows = result_df.collect()
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)
    assert sum(row.rejected for row in rows) <= 0.01 * len(rows)

    relabelled_dir = scratch_path(spark, "relabelled")
    corrupted_label = when(is_held_out(), "xx")
    docs = read_table(spark, sample_dir, "documents")
    docs.withColumn("lang", coalesce(corrupted_label, "lang")).write.parquet(
        f"{relabelled_dir}/documents.parquet"
    )
    assert to_multiset(document_languages(spark, relabelled_dir)) == to_multiset(
        result_df
    )


def test_scores_full_text_and_rejects_low_margin_predictions(spark):
    edge_case_rows = [
        (*row, lang) for row in EDGE_CASE_ROWS for lang in ("en", None)
    ] + [(1, "123", "digits")]
    dictionaries = train_dictionaries(
        make_documents_df(spark, LABELLED + edge_case_rows, "lang")
    )
    assert list(dictionaries) == ["en", "de", "fr"]

    german_with_english_prefix = (
        f"{generate_text(99, 300)} {generate_text(99, 50_000, 'de')}"
    )
    texts = [
        german_with_english_prefix,
        generate_text(99, 30, "fr").upper(),
        "漢字 と かな",
        None,
        "",
        "12 ?! ²",
    ]
    german, french, unknown, *non_alphabetic = collect_predictions(
        spark, texts, dictionaries
    )
    assert (german[::2], french[::2], unknown[2]) == (
        ("de", False),
        ("fr", False),
        True,
    )
    assert non_alphabetic == [("und", 0, True)] * 3
    assert collect_predictions(spark, texts[1:2], dictionaries, min_margin=0.9)[0][
        ::2
    ] == ("fr", True)


def test_training_sample_is_bounded_and_order_independent(spark):
    rows = [(n, "x" * n, "en") for n in range(1, 200)]
    first, second = (
        train_dictionaries(
            make_documents_df(spark, ordered_rows, "lang"), sample_docs=20
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert first == second and 0 < len(first["en"].split()) <= 20


def test_zero_or_one_trained_language(spark):
    assert train_dictionaries(make_documents_df(spark, [], "lang")) == {}
    assert collect_predictions(spark, ["words"], {}) == [("und", 0, True)]
    english_only = train_dictionaries(make_documents_df(spark, LABELLED[::3], "lang"))
    assert collect_predictions(spark, [generate_text(99)], english_only)[0][::2] == (
        "en",
        False,
    )
    assert collect_predictions(spark, [], english_only) == []
