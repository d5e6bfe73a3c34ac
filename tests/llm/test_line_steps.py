"""Test that line deduplication limits job count and broadcast size, since both consume memory.

All lines are synthetic.
"""

from __future__ import annotations

from collections import Counter
from uuid import uuid4

import pytest

from tests.llm.corpus import to_multiset, make_documents_df, generate_text
from tests.llm.test_lines import brute_force_line_dedup
from tests.support import get_physical_plan
from tiffin.llm import frames
from tiffin.llm.lines import remove_similar_lines
from tiffin.llm.unionfind import union_find

# Nearby lines overlap enough to meet the similarity threshold, but distant lines do not.
WORDS = generate_text(0, 150).split()
SLIDING_LINES = [(n, " ".join(WORDS[3 * n : 3 * n + 60])) for n in range(30)]


@pytest.fixture
def jobs_run(spark):
    """Yield a function that counts the Spark jobs the test has started so far."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield lambda: len(sc.statusTracker().getJobIdsForGroup(job_group))
    sc.setLocalProperty("spark.jobGroup.id", None)


def test_job_count_is_bounded_for_chain_of_similar_lines(spark, jobs_run):
    result_df = remove_similar_lines(make_documents_df(spark, SLIDING_LINES))
    assert to_multiset(result_df) == Counter(brute_force_line_dedup(SLIDING_LINES))
    assert 0 < jobs_run() <= 110


def test_job_count_is_bounded_for_path_compression(spark, jobs_run):
    roots_df = union_find(spark.range(100).selectExpr("id", "id + 1"))
    assert to_multiset(roots_df) == Counter((node, 0) for node in range(1, 101))
    assert 0 < jobs_run() <= 20


def test_broadcasts_only_within_row_limit(spark, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for row_count, is_broadcast in ((1_000_000, True), (1_000_001, False)):
        joined_df = spark.range(9).join(
            frames.broadcast_if_small(spark.range(row_count), row_count), "id"
        )
        assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast


def test_removes_similar_lines_with_broadcast_disabled(spark, set_conf, monkeypatch):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(frames, "_MAX_BROADCAST_ROWS", 0)
    rows = [*SLIDING_LINES, (30, "ab" * 400), (31, "ab" * 500)]
    assert to_multiset(remove_similar_lines(make_documents_df(spark, rows))) == Counter(
        brute_force_line_dedup(rows)
    )
