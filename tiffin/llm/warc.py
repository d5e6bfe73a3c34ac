"""Write WARC files, and read them in parallel by verifying the chain of record boundaries.

A task that starts in the middle of an archive cannot distinguish a real record from one embedded
in a payload. Each task therefore emits only candidates: the offsets in its byte range that parse
as a record, each with the offset of the next record. The real records are those reachable from
offset 0. Pointer jumping finds them, first within each range and then across ranges.

Tasks open files through PyArrow, so the directory must be on a file system that it supports.
"""

from __future__ import annotations

import base64
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    length,
    lit,
    regexp_extract,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tiffin.llm.frames import sanitize_text, stored, materialize_with_metrics
from tiffin.llm.warc_records import MAGIC_BYTES, format_record, read_record
from tiffin.operators.keys import salted_join
from tiffin.session import repartition_if_small
from tiffin.warehouse.files import FileSystemClient

# The WARC profile URI for a revisit record whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("offset", pa.int64()),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("http_head", pa.string()),
        ("payload", pa.binary()),
        ("stated_sha1", pa.string()),
    ]
)

# Approximate size in bytes of each record batch that a task yields.
_BATCH_BYTES = 8 << 20


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(path, safe="/:@") if re.match(r"\w+:/", path) else path
    )


def _open(path: str) -> io.BufferedReader:
    fs, fs_path = _resolve_filesystem(path)
    return io.BufferedReader(fs.open_input_file(fs_path), 1 << 20)


def _make_record_id(page_id: int | None, sha1: bytes) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}:{sha1.hex()}>"


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by `write_archives`."""
    return regexp_extract(record_id, r"^<urn:x-page:(-?\d+):", 1).try_cast("long")


def _format_page_record(page: dict, date: str, compress: bool) -> bytes:
    sha1 = page["sha1"]
    is_revisit = page["original"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], sha1),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(page["payload"])
    )
    if not is_revisit:
        return format_record(headers, block + page["payload"], compress)
    headers["WARC-Profile"] = _REVISIT_PROFILE
    headers["WARC-Refers-To"] = _make_record_id(page["original"], sha1)
    return format_record(headers, block, compress)


def _with_original_ids(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the `original` page id to each page whose payload can be deduplicated."""
    digests = stored(
        pages.where(length("payload") >= min_revisit_bytes)
        .select("page_id", "sha1")
        .distinct()
    )
    originals = (
        digests.groupBy("sha1")
        .agg(F.max("page_id").alias("original"), count("*").alias("pages"))
        .where("pages > 1")
    )
    join_key = struct("page_id", "sha1")
    revisits = stored(
        salted_join(digests, originals, "sha1", "page_id")
        .where("NOT page_id <=> original")
        .select(join_key.alias("page"), "original")
    )
    return (
        pages.withColumn("page", join_key).join(revisits, "page", "left").drop("page")
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> int:
    """Write a record per (`page_id`, `url`, `html`) row to a new directory and return the count.

    Among identical payloads of at least `min_revisit_bytes`, the largest `page_id` is written as
    a response and the rest as revisits of it. Null ids rank lowest, and duplicate rows produce
    identical records. Null html becomes an empty payload and a null url becomes `about:blank`.
    Each task writes one archive to a hidden temporary file and then renames it, so task retries
    leave no partial or duplicate archives.
    """
    if FileSystemClient(pages.sparkSession, output_dir).names(output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, (fs, root), record_count = (
            TaskContext.get(),
            _resolve_filesystem(output_dir),
            0,
        )
        filename = f"pages-{task.partitionId():06}.warc{'.gz' if compress else ''}"
        temp_path = f"{root}/.{filename}.{task.taskAttemptId()}"
        fs.create_dir(root)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as archive:
            for batch in batches:
                for page in batch.to_struct_array():
                    archive.write(_format_page_record(page.as_py(), date, compress))
                record_count += len(batch)
        fs.move(temp_path, f"{root}/{filename}")
        yield pa.record_batch({"records": [record_count]})

    payloads = (
        repartition_if_small(pages.select("page_id", "url", "html"))
        .select("page_id", "url", sanitize_text("html").cast("binary").alias("payload"))
        .withColumn("sha1", unhex(F.sha1("payload")))
    )
    counts = _with_original_ids(payloads, min_revisit_bytes).mapInArrow(
        write_partition, "records BIGINT"
    )
    return counts.agg(F.sum("records")).first()[0] or 0


def _scan_candidate_offsets(
    ranges: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each range's candidates: `offset`, `successor` and `exit` (where the chain leaves it)."""
    for path, size, start, end in (
        row.values() for batch in ranges for row in batch.to_pylist()
    ):
        with _open(path) as stream:
            stream.seek(start)
            data = stream.read(end - start + max(map(len, MAGIC_BYTES)))
            positions = [
                match.start()
                for magic in MAGIC_BYTES
                for match in re.finditer(re.escape(magic), data)
            ]
            edges = [
                (offset, record[2])
                for offset in sorted(start + position for position in positions)
                if offset < end
                and (record := read_record(stream, offset, size, with_block=False))
            ]
        if edges:
            offsets, successors = np.array(edges).T
            next_idx = np.searchsorted(offsets, successors).clip(max=len(edges) - 1)
            tail_idx = np.where(
                offsets[next_idx] == successors, next_idx, np.arange(len(edges))
            )
            for _ in range(len(edges).bit_length()):
                tail_idx = tail_idx[tail_idx]
            columns = [[path] * len(edges), offsets, successors, successors[tail_idx]]
            yield pa.record_batch(
                columns, names=["path", "offset", "successor", "exit"]
            )


def _find_entry_offsets(
    files: DataFrame, candidates: DataFrame, max_ranges: int
) -> DataFrame:
    """Find the offsets at which the record chain from the start of each file enters a range.

    After iteration k, `reached` holds the first 2^k entry offsets and each jump spans 2^k ranges.
    """
    join_keys = ["path", "offset"]
    reached = files.select("path", lit(0).cast("long").alias("offset"))
    possible_entries = reached.union(candidates.select("path", "exit").distinct())
    jumps = candidates.join(possible_entries, join_keys, "left_semi").select(
        *join_keys, "exit"
    )
    for _ in range((max_ranges - 1).bit_length()):
        jumps = stored(jumps)
        reached = stored(
            reached.union(reached.join(jumps, join_keys).select("path", "exit"))
        )
        next_jumps = jumps.toDF("path", "exit", "beyond")
        jumps = jumps.join(next_jumps, ["path", "exit"]).selectExpr(
            *join_keys, "beyond AS exit"
        )
    return reached


def _parse_sha1_header(headers: dict[str, str]) -> str | None:
    digest = headers.get("warc-payload-digest", "").upper()
    if re.fullmatch("SHA1:[A-Z2-7]{32}", digest):
        return base64.b32decode(digest[5:]).hex()
    return digest[5:].lower() if re.fullmatch("SHA1:[0-9A-F]{40}", digest) else None


def _read_range_records(path: str, size: int, offset: int, end: int) -> Iterator[tuple]:
    """Yield the records from a verified offset to the end of its range."""
    with _open(path) as stream:
        while offset < end:
            record = read_record(stream, offset, size)
            if record is None:
                raise ValueError(
                    f"{path} is damaged: no whole record starts at byte {offset}"
                )
            headers, payload, next_offset = record
            http_head = None
            if headers.get("content-type", "").startswith("application/http"):
                http_head, _, payload = payload.partition(b"\r\n\r\n")
                http_head = http_head.decode("latin-1")
            yield path, offset, list(
                headers.items()
            ), http_head, payload, _parse_sha1_header(headers)
            offset = next_offset


def _read_record_batches(entries: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for entry in (row for batch in entries for row in batch.to_pylist()):
        for record in _read_range_records(**entry):
            records.append(record)
            buffered_bytes += len(record[4]) + 1000
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(records, pa.struct(_RECORD_SCHEMA))
                )
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(records, pa.struct(_RECORD_SCHEMA)))


def read_archives(
    spark: SparkSession, input_dir: str, range_bytes: int = 32 << 20
) -> DataFrame:
    """Read all records from a directory's `.warc` and `.warc.gz` files, split by byte range.

    Returns `path`, `offset`, `headers` (a map with lowercase keys), `http_head` (null unless
    the block is an HTTP message), `payload` and `stated_sha1` (the record's declared payload
    digest, in hex). Records embedded in payloads are skipped, and a missing directory or empty
    file yields no records. A broken record chain raises an error with the path and byte offset.
    """
    schema = from_arrow_schema(_RECORD_SCHEMA)
    if not FileSystemClient(spark, input_dir).exists(input_dir):
        return spark.createDataFrame([], schema)
    listing = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    )
    range_count = ceil(col("size") / range_bytes)
    files, metrics = materialize_with_metrics(
        listing.selectExpr("path", "length AS size").where("size > 0"),
        ranges=F.sum(range_count),
        most_ranges=F.max(range_count),
    )
    num_partitions = min(
        metrics["ranges"] or 1, 4 * spark.sparkContext.defaultParallelism
    )
    range_end = f"least((offset div {range_bytes} + 1) * {range_bytes}, size) AS end"

    def partition_ranges(start_offsets: DataFrame) -> DataFrame:
        byte_ranges = start_offsets.selectExpr("path", "size", "offset", range_end)
        return byte_ranges.repartitionByRange(num_partitions, "path", "offset")

    ranges = files.selectExpr(
        "*", f"explode(sequence(0L, size - 1, {range_bytes}L)) AS offset"
    )
    candidates = stored(
        partition_ranges(ranges).mapInArrow(
            _scan_candidate_offsets,
            "path STRING, offset BIGINT, successor BIGINT, exit BIGINT",
        )
    )
    entries = _find_entry_offsets(files, candidates, metrics["most_ranges"] or 1).join(
        files, "path"
    )
    return partition_ranges(entries.where("offset < size")).mapInArrow(
        _read_record_batches, schema
    )
