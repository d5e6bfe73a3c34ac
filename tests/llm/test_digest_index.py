"""Test exact deduplication within a batch and across batches."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    id_order,
    generate_text,
    run_sql,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows
from tiffin.llm.definitions import EXACT_DUPLICATES_SQL
from tiffin.llm.digest_index import DigestIndex
from tiffin.llm.queries import exact_duplicates
from tiffin.session import scratch_path

pytestmark = pytest.mark.concurrent


def brute_force_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=id_order)
        for rank, doc_id in enumerate(ids):
            yield doc_id, hashlib.sha256(text.encode()).digest(), ids[0], len(
                ids
            ), rank == 0


WHITESPACE_VARIANTS = list(
    enumerate(["a b", "a  b", "a\tb", "a \r\n b", " a b", "a\u00a0b", "A b", "a\x1cb"])
)


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS + WHITESPACE_VARIANTS], ids=["empty", "odd"]
)
def test_deduplicates_single_batch(split, rows):
    result_df = DigestIndex(split, scratch_path(split, "index")).deduplicate(
        make_documents_df(split, rows)
    )
    assert to_multiset(result_df.drop("row_key")) == Counter(
        brute_force_exact_dedup(rows)
    )


def test_incremental_dedup_uses_persisted_index_and_is_idempotent(spark):
    index_dir = scratch_path(spark, "index")
    initial_index = DigestIndex(spark, index_dir, buckets=3)
    initial_index.deduplicate(make_documents_df(spark, [(5, "old"), (6, "other")]))
    spark.sql(f"DROP TABLE {initial_index.table}")

    index = DigestIndex(spark, index_dir, buckets=7)
    for _ in range(2):
        result_df = index.deduplicate(
            make_documents_df(spark, [(1, "old"), (8, "new"), (9, "new")])
        )
        assert collect_sorted_rows(result_df, "doc_id", "keep_id", "kept") == [
            (1, 5, False),
            (8, 8, True),
            (9, 8, False),
        ]
    assert index.buckets == 3 and collect_sorted_rows(index.read(), "keep_id") == [
        (5,),
        (6,),
        (8,),
    ]


def test_index_is_bucketed_sorted_and_joined_without_shuffle(spark):
    index = DigestIndex(spark, scratch_path(spark, "index"), buckets=4)
    index.deduplicate(
        make_documents_df(spark, [(n, generate_text(n)) for n in range(100)])
    )
    digests_per_file = [
        pq.read_table(urlsplit(path).path)["digest"]
        for path in index.read().inputFiles()
    ]
    assert len(digests_per_file) == 4 and all(
        digests.to_pylist() == sorted(digests.to_pylist())
        for digests in digests_per_file
    )

    plan = get_physical_plan(
        index.unseen(spark.range(9).selectExpr("unhex(sha2(string(id), 256)) digest"))
    )
    assert "SortMergeJoin LeftAnti" in plan and "Bucketed: true" in plan
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        exact_duplicates(spark, sample_dir), run_sql(sample_dir, EXACT_DUPLICATES_SQL)
    )
