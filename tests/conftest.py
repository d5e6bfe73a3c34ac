"""Shared fixtures, and hooks that run tests marked `concurrent` in parallel.

A warehouse load over a few rows is a long chain of tiny Spark jobs that leaves most cores idle.
Concurrent tests run after all other tests. They may only use parametrized arguments and
session-scoped fixtures, and must not modify any configuration.
"""

from __future__ import annotations

import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from tests.awkward import generate_edge_case_rows
from tests.support import write_landing
from tiffin.session import build_session
from tiffin.sources.landing import LandingZone
from tiffin.streaming.runner import read_file_stream
from tiffin.warehouse.store import Warehouse

_RUNNING_SUITE = pytest.StashKey[str]()


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Use only the C1 JIT compiler, which is faster for the many tiny queries in tests.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            # Use a zone with daylight saving time to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def split(spark):
    """Return a session without AQE coalescing, so tiny inputs span partitions like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_landing(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def landed(spark, tmp_path_factory):
    """Return a factory that writes source table rows to a new landing zone."""
    base_dir = tmp_path_factory.mktemp("landings")
    return lambda **rows: LandingZone(
        spark, write_landing(base_dir / uuid4().hex, **rows)
    )


@pytest.fixture(scope="session")
def folders(sample_dir, awkward_dir, landed) -> dict[str, str]:
    """Return landing directories by name, for tests that run against multiple datasets."""
    return {
        "sample": sample_dir,
        "large": f"{os.environ['TEST_DATA_DIR']}/sf0.1",
        "awkward": awkward_dir,
        "empty": landed().folder,
    }


@pytest.fixture(scope="session")
def shuffled(spark, awkward_dir, tmp_path_factory):
    """Return a factory that streams each source's out-of-order rows from three files."""
    input_dir = tmp_path_factory.mktemp("inbox")
    for source in ("order_docs", "bonus_outbox", "delivery_feed"):
        table = pq.read_table(f"{awkward_dir}/{source}.parquet")
        (input_dir / source).mkdir()
        for part in range(3):
            pq.write_table(table[part::3], input_dir / source / f"{part}.parquet")
    return lambda *names: {
        name: read_file_stream(spark, name, f"{input_dir}/{name}", 1) for name in names
    }


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def _is_concurrent(test: pytest.Item) -> bool:
    return test.get_closest_marker("concurrent") is not None


def pytest_collection_modifyitems(items: list[pytest.Function]) -> None:
    items.sort(key=_is_concurrent)
    for test in filter(_is_concurrent, items):
        test.fixturenames.append("concurrent_runs")


def _get_suite_name(test: pytest.Item) -> str:
    return test.nodeid.partition("/")[0]


def pytest_runtest_setup(item: pytest.Item) -> None:
    item.session.stash[_RUNNING_SUITE] = _get_suite_name(item)


@pytest.fixture(scope="session")
def concurrent_runs(request):
    """Submit the current suite's selected concurrent tests and yield their futures, keyed by test.

    A suite in another directory that imports this fixture gets its own instance and uses
    different fixtures.
    """
    pool, futures = ThreadPoolExecutor(6), {}
    suite = request.session.stash[_RUNNING_SUITE]
    for test in filter(_is_concurrent, request.session.items):
        if _get_suite_name(test) != suite:
            continue
        params = test.callspec.params if hasattr(test, "callspec") else {}
        fixture_names = inspect.signature(test.obj).parameters.keys() - params.keys()
        fixtures = {name: request.getfixturevalue(name) for name in fixture_names}
        futures[test] = pool.submit(test.obj, **params, **fixtures)
    yield futures
    pool.shutdown(cancel_futures=True)


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    if not _is_concurrent(pyfuncitem):
        return None
    pyfuncitem.funcargs["concurrent_runs"][pyfuncitem].result()
    return True
