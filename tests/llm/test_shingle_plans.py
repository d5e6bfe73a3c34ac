"""Physical plan checks that guard against shingling performance regressions."""

from __future__ import annotations

import re

from tests.support import get_physical_plan
from tiffin.llm import shingles
from tiffin.llm.shingles import LineSimilarityConfig, are_similar


def test_signatures_are_not_shuffled(spark):
    lines_df = spark.range(9, numPartitions=3).selectExpr(
        "-id AS line_id", "string(id) AS line"
    )
    plan = get_physical_plan(
        shingles._compute_signatures(lines_df, LineSimilarityConfig(bands=1), "0L")
    )
    operators = re.findall("HashAggregate|Generate|Exchange", plan.partition("\n\n")[0])
    assert operators == ["HashAggregate", "HashAggregate", "Generate", "Exchange"]


def test_shingling_does_not_use_regex(spark):
    config = LineSimilarityConfig()
    lines_df = spark.range(9).selectExpr(
        "id AS line_id", "string(id) AS line", "string(-id) AS other"
    )
    assert "regexp" not in get_physical_plan(
        lines_df.select(are_similar("line", "other", config))
    )
    assert "regexp" not in get_physical_plan(
        shingles.build_bitmap_table(lines_df, config)
    )
