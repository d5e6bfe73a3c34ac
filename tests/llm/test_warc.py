"""Verify that WARC archives round-trip at any split size, using synthetic pages and records."""

from __future__ import annotations

import gzip
import hashlib
from collections import Counter
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text, run_sql
from tests.support import assert_same_rows, collect_sorted_rows
from tiffin.llm.definitions import ARCHIVED_PAGES_SQL
from tiffin.llm.queries import archived_pages
from tiffin.llm.warc import read_archives, write_archives
from tiffin.session import scratch_path

pytestmark = pytest.mark.concurrent


def make_header(content_length):
    fields = (
        b"WARC-Type: resource\r\nX-Note: a\r\n b\r\ncontent-length: %d\r\n"
        % content_length
    )
    return b"WARC/1.0\r\n" + fields + b"\r\n"


def make_record(payload):
    return make_header(len(payload)) + payload + b"\r\n\r\n"


def write_archive_files(spark, files):
    archive_dir = Path(urlsplit(scratch_path(spark, "web archives")).path)
    archive_dir.mkdir()
    for name, content in files.items():
        (archive_dir / name).write_bytes(content)
    return str(archive_dir)


DECOY_PAYLOADS = [
    b"plain",
    b"",
    b"WARC/1.0\r\n" * 50,
    b"".join(make_record(b"quoted %d" % n) for n in range(20)),
    b"a decoy that ends where its host does " + make_header(4) + b"tail",
    make_header(10**15),
    gzip.compress(make_record(b"nested member")) * 5,
    b"last",
]


@pytest.mark.parametrize("range_bytes", [61, 700, 1 << 20])
def test_records_embedded_in_payloads_are_not_parsed_as_records(spark, range_bytes):
    files = {
        "plain.warc": b"".join(map(make_record, DECOY_PAYLOADS)),
        "stored.warc.gz": b"".join(
            gzip.compress(make_record(p), compresslevel=0) for p in DECOY_PAYLOADS
        ),
        "empty.warc": b"",
        "notes.txt": b"not an archive",
    }
    records = read_archives(
        spark, write_archive_files(spark, files), range_bytes
    ).collect()
    assert [
        row.payload for row in sorted(records, key=lambda row: row[:2])
    ] == DECOY_PAYLOADS * 2
    assert {row.headers["x-note"] for row in records} == {"a b"}


def test_truncated_record_raises(spark):
    valid_record = make_record(b"whole")
    archive_dir = write_archive_files(
        spark, {"cut.warc": valid_record + make_record(b"cut off")[:-6] + valid_record}
    )
    with pytest.raises(
        PythonException, match=f"no whole record starts at byte {len(valid_record)}"
    ):
        read_archives(spark, archive_dir, range_bytes=len(valid_record)).collect()


@pytest.mark.parametrize("compress", [False, True])
def test_edge_case_pages_round_trip(spark, compress):
    large_html = "é" * 500
    small_html = "x" * 999
    embedded_record = make_record(generate_text(1).encode()).decode()
    responses = [
        *EDGE_CASE_ROWS,
        (3, large_html),
        (3, large_html),
        (4, small_html),
        (5, small_html),
        (6, embedded_record),
    ]
    revisits = [(1, large_html), (1, large_html), (None, large_html)]
    urls = [None, "http://example.org/é\r\nWARC-Type: forged"]
    rows = [(*row, urls[n % 2]) for n, row in enumerate(responses + revisits)]
    pages_df = make_documents_df(spark, rows, "url").withColumnsRenamed(
        {"doc_id": "page_id", "text": "html"}
    )
    archive_dir = scratch_path(spark, "archives")
    assert write_archives(pages_df, archive_dir, compress=compress) == len(rows)
    with pytest.raises(FileExistsError):
        write_archives(pages_df, archive_dir)

    def make_record_id(page_id, html):
        return f"<urn:x-page:{page_id or ''}:{hashlib.sha1((html or '').encode()).hexdigest()}>"

    fields = ("warc-record-id", "warc-type", "warc-refers-to")
    records = read_archives(spark, archive_dir, range_bytes=100_000).collect()
    assert Counter(
        (*map(row.headers.get, fields), row.payload) for row in records
    ) == Counter(
        [
            (make_record_id(*row), "response", None, (row[1] or "").encode())
            for row in responses
        ]
        + [
            (make_record_id(*row), "revisit", make_record_id(3, large_html), b"")
            for row in revisits
        ]
    )
    assert all(row.stated_sha1 in row.headers["warc-record-id"] for row in records)


@pytest.mark.parametrize("count", [0, 3])
def test_archived_pages_query_reports_full_payloads_for_revisits(spark, count):
    source_dir = scratch_path(spark, "pages")
    digest = hashlib.sha1(b"x" * 1000).hexdigest()
    pages_df = spark.range(count).selectExpr(
        "id page_id", "'u' url", "repeat('x', 1000) html"
    )
    pages_df.write.parquet(f"{source_dir}/pages.parquet")
    record_metadata = [("revisit", 2), ("revisit", 2), ("response", None)][:count]
    expected = [
        (page_id, 1000, digest, *metadata)
        for page_id, metadata in enumerate(record_metadata)
    ]
    assert collect_sorted_rows(archived_pages(spark, source_dir)) == expected


def test_archived_pages_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        archived_pages(spark, sample_dir), run_sql(sample_dir, ARCHIVED_PAGES_SQL)
    )
