"""Tests for the CLI and Spark session helpers."""

from __future__ import annotations
from types import SimpleNamespace

import pytest

from tests.support import make_user
from tiffin.session import run_in_parallel, get_checkpoint_dir
from tiffin.warehouse.catalog import DM_USERS


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_in_parallel_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
