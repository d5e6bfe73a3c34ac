"""Test source connectors and ingestion without database or network access.

All URLs, credentials and malformed records are synthetic test data.
"""

from __future__ import annotations

import io
import json
from urllib.error import HTTPError

import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrameReader

from tests.support import parse_ts, collect_sorted_rows
from tiffin.plans.lifecycle.intake import SourceIngestor
from tiffin.sources import rest
from tiffin.sources.documents import extract_documents
from tiffin.sources.relational import DatabaseTable, extract_rows


@pytest.fixture
def intake(warehouse, tmp_path) -> SourceIngestor:
    return SourceIngestor(warehouse, str(tmp_path / "landing"))


def test_jdbc_read_partitions_only_unread_id_range(spark, monkeypatch):
    table_df = spark.createDataFrame(
        [(3, 1), (2**40, 2), (2**41, 3)], "id bigint, other int"
    )
    captured_options = []
    monkeypatch.setattr(
        DataFrameReader,
        "options",
        lambda self, **opts: captured_options.append(opts) or self,
    )
    monkeypatch.setattr(DataFrameReader, "load", lambda self: table_df)
    source = DatabaseTable(
        "jdbc:postgresql://db.invalid/bonus", "outbox", {"password": "made-up"}
    )

    extracted_df = extract_rows(spark, source, {"id": "bigint"}, {"last_loaded_id": 3})
    assert collect_sorted_rows(extracted_df) == [(2**40,), (2**41,)]
    partition_options = {
        "partitionColumn": "id",
        "lowerBound": 2**40,
        "upperBound": 2**41,
        "numPartitions": 8,
    }
    assert (
        captured_options[-1].items()
        >= {**partition_options, "dbtable": "outbox", "password": "made-up"}.items()
    )
    assert extract_rows(
        spark, source, {"id": "bigint"}, {"last_loaded_id": 2**41}
    ).isEmpty()
    assert "made-up" not in repr(source)


def test_malformed_lines_are_quarantined_verbatim(spark, tmp_path):
    valid_line = '{"_id": "a", "update_ts": "2024-03-10T02:30:00.000001", "tags": [1], "extra": 1}'
    old_line = '{"_id": "b", "update_ts": "2022-01-01 00:00:00"}'
    malformed_lines = [
        valid_line[:-1],
        valid_line + "}",
        f"[{valid_line}]",
        valid_line.replace("[1]", '["x"]'),
        "null",
    ]
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "part.json").write_text(
        "\n".join([valid_line, "", old_line, *malformed_lines, valid_line])
    )

    schema = "_id string, update_ts timestamp_ntz, tags array<int>"
    quarantine_path = f"{tmp_path}/bad"
    for _ in range(2):
        documents_df = extract_documents(
            spark, f"{tmp_path}/export", schema, {}, quarantine_path
        )
    canonical_json = (
        '{"_id":"a","extra":1,"tags":[1],"update_ts":"2024-03-10T02:30:00.000001"}'
    )
    assert (
        collect_sorted_rows(documents_df)
        == [("a", parse_ts("2024-03-10 02:30:00.000001"), [1], canonical_json)] * 2
    )
    assert collect_sorted_rows(spark.read.parquet(quarantine_path), "line") == [
        (text,) for text in sorted(malformed_lines)
    ]


def test_split_json_array_preserves_raw_item_text():
    items = ['{"b": 1.50,  "a": "],"}', "[1, 2]", '"x"', "1e2"]
    assert rest.split_json_array(" [ " + " ,\n".join(items) + "]\n") == items
    for page in ('{"error": "busy"}', "[1, 2", ""):
        with pytest.raises(ValueError):
            rest.split_json_array(page)


@pytest.mark.parametrize("requests_at_once", [1, 3, 7])
def test_pagination_stops_only_at_first_empty_page(spark, requests_at_once):
    pages = {0: "[1, 2]", 2: "[3]", 4: "[4, 5]", 6: "[6]", 8: "[]", 10: "[99]"}
    items_df = rest.read_pages(
        spark, lambda params: pages.get(params["offset"], "[]"), {}, 2, requests_at_once
    )
    positions = [(0, 0), (0, 1), (2, 0), (4, 0), (4, 1), (6, 0)]
    assert collect_sorted_rows(items_df) == [
        (*position, str(n)) for n, position in enumerate(positions, start=1)
    ]


def test_read_pages_propagates_request_errors(spark):
    def fetch(params):
        if params["offset"] == 100:
            raise ConnectionError("the endpoint is down")
        return "[1]" if params["offset"] < 500 else "[]"

    with pytest.raises(PythonException, match="the endpoint is down"):
        rest.read_pages(spark, fetch)


@pytest.mark.parametrize(
    ("statuses", "succeeds"),
    [([503, 429, 200], True), ([404], False), ([500] * 3, False)],
)
def test_only_transient_errors_are_retried(monkeypatch, statuses, succeeds):
    remaining_statuses = list(statuses)

    def fake_urlopen(request, timeout):
        assert request.full_url == "https://api.invalid/couriers?offset=50"
        assert request.get_header("X-api-key") == "made-up"
        if (status := remaining_statuses.pop(0)) != 200:
            raise HTTPError(request.full_url, status, "", None, None)
        return io.BytesIO(b"[]")

    monkeypatch.setattr(rest, "urlopen", fake_urlopen)
    fetch = rest.HttpPageFetcher(
        "https://api.invalid/couriers", {"X-API-Key": "made-up"}, 1, (0, 0)
    )
    if succeeds:
        assert fetch({"offset": 50}) == "[]"
    else:
        with pytest.raises(HTTPError):
            fetch({"offset": 50})
    assert not remaining_statuses


def test_loyalty_ingestion_is_idempotent_after_cursor_loss(spark, intake):
    members_df = spark.range(5).selectExpr(
        "int(id) AS id", "'u' || id AS order_user_id", "1 AS other"
    )
    assert intake.loyalty_table("bonus_users", members_df.filter("id < 3")) == 3
    assert intake.loyalty_table("bonus_users", members_df.filter("id < 3")) == 0
    intake.cursors.save({"intake_bonus_users": {}})
    intake.loyalty_table("bonus_users", members_df)
    assert collect_sorted_rows(intake.landing["bonus_users"]) == [
        (n, f"u{n}") for n in range(5)
    ]


def test_documents_are_ingested_in_update_ts_order(spark, intake):
    orders_df = spark.range(3).selectExpr(
        "'o' || id AS _id",
        "make_timestamp_ntz(2024, 1, 3 - id, 0, 0, 0) AS update_ts",
        "'2024-01-01 08:00:00' AS date",
        "struct('u1' AS id) AS user",
    )
    assert intake.collection("order_docs", orders_df.filter("_id != 'o0'")) == 2
    assert intake.collection("order_docs", orders_df) == 1
    landed_rows = collect_sorted_rows(
        intake.landing["order_docs"], "read_seq", "_id", "order_user.id", "order_date"
    )
    assert landed_rows == [
        (n, f"o{3 - n}", "u1", parse_ts("2024-01-01 08:00")) for n in (1, 2, 3)
    ]


def test_feed_requests_include_query_parameters(intake):
    def echo_params(params):
        return json.dumps([params] if params["offset"] < 100 else [])

    assert intake.couriers(echo_params, parse_ts("2024-03-01 00:05")) == 2
    for run_time in ("2024-03-01 00:05", "2024-03-02 00:05"):
        intake.deliveries(echo_params, parse_ts(run_time))
    courier_rows = collect_sorted_rows(intake.landing["courier_feed"])
    assert json.loads(courier_rows[1][2]) == {
        "sort_field": "id",
        "offset": 50,
        "limit": 50,
    }
    delivery_rows = collect_sorted_rows(intake.landing["delivery_feed"])
    assert [(seq, json.loads(item)["from"]) for seq, _, item in delivery_rows] == [
        (1, "2024-02-23 00:00:00"),
        (2, "2024-02-23 00:00:00"),
        (3, "2024-02-24 00:00:00"),
        (4, "2024-02-24 00:00:00"),
    ]


def test_backfill_request_window_uses_logical_date(intake):
    def echo_params(params):
        return json.dumps([params] if params["offset"] == 0 else [])

    intake.courier_service(
        echo_params,
        echo_params,
        parse_ts("2024-03-20 00:05"),
        parse_ts("2024-03-01").date(),
        2,
    )
    ((item,),) = collect_sorted_rows(intake.landing["delivery_feed"], "item")
    assert json.loads(item)["from"] == "2024-02-28 00:00:00"
