"""Queries that run each corpus operator with production settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    regexp_extract,
    sha1,
    sha2,
    size,
    when,
)

from tiffin.llm.decontamination import find_contamination
from tiffin.llm.digest_index import DigestIndex
from tiffin.llm.extraction import extract_main_text
from tiffin.llm.frames import sanitize_text
from tiffin.llm.language import detect_language, train_dictionaries
from tiffin.llm.lines import remove_similar_lines
from tiffin.llm.packing import split_into_pieces, pack_pieces
from tiffin.llm.sharding import assign_shards
from tiffin.llm.simhash import find_near_duplicates
from tiffin.llm.token_counts import count_tokens
from tiffin.llm.tokenizing import Vocabulary
from tiffin.llm.warc import extract_page_id, read_archives, write_archives
from tiffin.session import configure_session, scratch_path, repartition_if_small


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `<name>.parquet` from `source_dir`."""
    return configure_session(spark).read.parquet(f"{source_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark and the items it matches."""
    docs, benchmark = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def balanced_shards(spark: SparkSession, source_dir: str, shards: int = 8) -> DataFrame:
    """Assign documents to shards of near-equal byte size, based on size, language and checksum.

    Duplicates match on all three, so they share a shard unless they span a shard boundary.
    """
    text_bytes = sanitize_text("text").cast("binary")
    metadata = read_table(spark, source_dir, "documents").select(
        "doc_id",
        "lang",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    dimensions = ["size", "lang", "text_crc32"]
    return assign_shards(
        metadata, dimensions, "size", "doc_id", shards=shards
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def exact_duplicates(
    spark: SparkSession, source_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Map each document to its canonical copy. Without `index_dir`, the index starts empty."""
    index = DigestIndex(spark, index_dir or scratch_path(spark, "digest-index"))
    return index.deduplicate(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def build_packing_manifest(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    capacity: int = 1024,
    end_id: int = 2,
) -> DataFrame:
    """Return each document piece's position in the training sequences and its token checksum."""
    vocabulary = Vocabulary.read("byte_bpe_50k.json", tokenizer_dir)
    pieces = split_into_pieces(docs, vocabulary, capacity, end_id)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def packed_sequences(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack all documents into 1,024-token sequences and return the packing manifest."""
    return build_packing_manifest(
        read_table(spark, source_dir, "documents"), tokenizer_dir
    )


def simhash_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    return find_near_duplicates(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def is_held_out() -> Column:
    """Return a predicate selecting the third of documents held out for evaluating accuracy."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on the documents that are not held out, then predict every document's language."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    prediction = detect_language(
        "text", train_dictionaries(docs.filter(~is_held_out()))
    )
    return (
        repartition_if_small(docs)
        .select("doc_id", is_held_out().alias("held_out"), prediction.alias("guess"))
        .select("doc_id", "held_out", "guess.*")
        .withColumnRenamed("lang", "lang_pred")
    )


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every document with exact and near duplicates of earlier lines removed."""
    return remove_similar_lines(read_table(spark, source_dir, "documents"))


def cached_token_counts(
    spark: SparkSession,
    source_dir: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
    limit: int = 4096,
) -> DataFrame:
    """Count tokens and flag documents over `limit`. Without `cache_dir`, the cache starts empty."""
    counts = count_tokens(
        read_table(spark, source_dir, "documents"),
        Vocabulary.read("piece_bpe_32k.model", tokenizer_dir),
        cache_dir or scratch_path(spark, "token-cache"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def archived_pages(
    spark: SparkSession, source_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files with deduplicated payloads, then read back record metadata."""
    archive_dir = archive_dir or scratch_path(spark, "archives")
    write_archives(read_table(spark, source_dir, "pages"), archive_dir)
    record_type = col("headers")["warc-type"]
    is_revisit = record_type == "revisit"
    content_length = regexp_extract("http_head", r"\nContent-Length: (\d+)", 1).cast(
        "long"
    )
    digest = when(is_revisit, col("stated_sha1")).otherwise(sha1("payload"))
    return read_archives(spark, archive_dir).select(
        extract_page_id(col("headers")["warc-record-id"]).alias("page_id"),
        when(is_revisit, content_length)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        digest.alias("payload_digest"),
        record_type.alias("record_type"),
        extract_page_id(col("headers")["warc-refers-to"]).alias("refers_to"),
    )


def main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of every page, removing navigation, ads, comments and markup."""
    pages = repartition_if_small(
        read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    )
    texts = pages.select("page_id", "url", extract_main_text("html").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))
