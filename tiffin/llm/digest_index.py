"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. Each batch is reduced to its distinct
digests and matched to the index with a bucketed sort-merge join, so only the batch is shuffled,
regardless of the index size.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace, sha2, unhex

from tiffin.llm.frames import sanitize_text, seniority, stored, materialize_with_count
from tiffin.operators.keys import salted_join
from tiffin.session import repartition_if_small
from tiffin.warehouse.files import FileSystemClient


def text_digest(text: Column) -> Column:
    """Return the SHA-256 of `text` after collapsing each run of ASCII whitespace to one space."""
    # The pattern skips single spaces to avoid one replacement per word.
    normalized = regexp_replace(text, r"\s{2,}|[\x09-\x0D]", " ")
    return unhex(sha2(normalized, 256))


class DigestIndex:
    """Persistent mapping from each known `digest` to its canonical document ID (`keep_id`).

    `buckets` applies only when the index is created and is persisted with it; aim for tens of
    millions of digests per bucket. Run only one writer per folder at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self.spark = spark
        fs = FileSystemClient(spark, folder)
        bucket_count_path = f"{folder}/_buckets"
        if not fs.exists(bucket_count_path):
            buckets = buckets or spark.conf.get("spark.sql.shuffle.partitions")
            fs.create_text(bucket_count_path, str(buckets))
        self.buckets = int(fs.read_text(bucket_count_path))
        table_hash = hashlib.sha256(f"{self.buckets} {folder}".encode()).hexdigest()
        self.table = f"digest_index_{table_hash[:24]}"
        location = folder.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet"
            f" CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS"
            f" LOCATION '{location}'"
        )

    def read(self) -> DataFrame:
        """Refresh and return the index table."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index, using a sort-merge anti-join."""
        return self._merge(digests, "left_anti")

    def _merge(self, digests: DataFrame, how: str) -> DataFrame:
        repartitioned = digests.repartition(self.buckets, "digest")
        return repartitioned.join(self.read().hint("merge"), "digest", how)

    def _append(self, entries: DataFrame) -> None:
        entries, count = materialize_with_count(entries)
        if count:
            entries.repartition(self.buckets, "digest").write.insertInto(self.table)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Flag the documents to keep in a batch and append new digests to the index.

        Texts are duplicates if they differ only in the length and type of their whitespace; null
        is treated as an empty string. Already indexed texts retain their canonical document. For
        new texts, the smallest `doc_id` is kept (nulls last), and only one copy of identical rows
        is kept. Reprocessing a batch is idempotent, even after a failure.

        Returns one row per input row: `doc_id`, `row_key`, `digest`, `keep_id`, `group_size`
        (rows in this batch with the same digest) and `kept`.
        """
        texts = repartition_if_small(docs.select("doc_id", "text"))
        digests = stored(
            texts.select(
                seniority(), text_digest(sanitize_text("text")).alias("digest")
            )
        )
        groups = stored(
            digests.groupBy("digest").agg(
                F.min("seniority").alias("first"), F.count("*").alias("group_size")
            )
        )
        self._append(self.unseen(groups.select("digest", "first.row_key.doc_id")))
        return salted_join(
            digests, self._merge(groups, "inner"), "digest", "seniority"
        ).selectExpr(
            "seniority.row_key.doc_id",
            "seniority.row_key",
            "digest",
            "keep_id",
            "group_size",
            "seniority = first AND seniority.row_key.doc_id <=> keep_id AS kept",
        )
