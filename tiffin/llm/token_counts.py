"""Token counting with a persistent cache to avoid tokenizing the same text twice."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, sha2, struct, unhex

from tiffin.llm.frames import sanitize_text, stored, materialize_with_count
from tiffin.llm.tokenizing import ID_BYTES, Vocabulary
from tiffin.operators.keys import salted_join
from tiffin.warehouse.files import FileSystemClient

_CACHE_SCHEMA = "digest BINARY, n_tokens BIGINT"


def _read_cache(spark: SparkSession, cache_path: str) -> DataFrame:
    if FileSystemClient(spark, cache_path).exists(cache_path):
        return spark.read.schema(_CACHE_SCHEMA).parquet(cache_path)
    return spark.createDataFrame([], _CACHE_SCHEMA).limit(0)


def _compute_token_counts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or vocabulary.encoder()
            counts = [
                len(encode(text.as_py())) // ID_BYTES for text in batch["content"]
            ]
            yield batch.select(["digest"]).append_column(
                "n_tokens", pa.array(counts, pa.int64())
            )

    return texts.mapInArrow(count_batch_tokens, _CACHE_SCHEMA)


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    cache_dir: str,
    normalize: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Count the tokens in each document, tokenizing only distinct texts that are not yet cached.

    The content counted is the full text, with null treated as empty and `normalize` applied if
    given. The cache is keyed by the SHA-256 of the content and partitioned by the tokenizer's
    version digest, so tokenizers can share a directory. Cache misses are appended; duplicate
    entries written by concurrent runs are harmless.

    Returns one row per input row, regardless of its id: `doc_id`, `n_bytes` (the content's UTF-8
    length) and `n_tokens`.
    """
    spark = docs.sparkSession
    cache_path = f"{cache_dir}/tokenizer={vocabulary.version_digest()}"
    content = normalize(sanitize_text("text")) if normalize else sanitize_text("text")
    texts = docs.select("doc_id", content.alias("content")).withColumn(
        "digest", unhex(sha2("content", 256))
    )
    digests = stored(
        texts.select(
            "doc_id", "digest", octet_length("content").cast("long").alias("n_bytes")
        )
    )

    # Pick one document per cache miss so that duplicates of a frequent text don't skew the join.
    source_key = struct("digest", "doc_id").alias("source")
    cache_misses, miss_count = materialize_with_count(
        digests.groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"))
        .join(_read_cache(spark, cache_path), "digest", "left_anti")
        .select(source_key)
    )
    if miss_count:
        uncached = texts.select(source_key, "content").join(
            cache_misses, "source", "left_semi"
        )
        deduplicated = uncached.dropDuplicates(["source"]).select(
            "source.digest", "content"
        )
        _compute_token_counts(deduplicated, vocabulary).write.parquet(
            cache_path, mode="append"
        )

    counts = (
        _read_cache(spark, cache_path)
        .join(digests.select("digest").distinct(), "digest", "left_semi")
        .dropDuplicates(["digest"])
    )
    return salted_join(digests, counts, "digest", "doc_id").select(
        "doc_id", "n_bytes", "n_tokens"
    )
