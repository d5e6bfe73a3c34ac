"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the source table
directory. All stages except the last filter the documents and preserve their schema. Every stage
returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tiffin.llm.decontamination import find_contamination
from tiffin.llm.digest_index import DigestIndex
from tiffin.llm.frames import filter_documents, stored
from tiffin.llm.language import detect_language, train_dictionaries
from tiffin.llm.queries import is_held_out, build_packing_manifest, read_table
from tiffin.llm.simhash import find_near_duplicates
from tiffin.session import scratch_path, repartition_if_small


def drop_unclear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language cannot be detected confidently.

    The detector is trained on the labelled documents that are not held out. If there are none,
    no language can be detected and all documents are dropped.
    """
    prediction = detect_language(
        "text", train_dictionaries(docs.filter(~is_held_out()))
    )
    return repartition_if_small(docs).filter(~prediction["rejected"])


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest id.

    Null text is treated as an empty string, and null ids sort last.
    """
    index = DigestIndex(spark, scratch_path(spark, "digest-index"))
    return filter_documents(docs, index.deduplicate(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each cluster of similar SimHash fingerprints, keeping the smallest id.

    Null and blank texts share one fingerprint, and null ids sort last.
    """
    return filter_documents(
        docs, find_near_duplicates(docs, shingle_words=4, distance=4)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap benchmark passages.

    Each row is evaluated independently, so null texts and uncontaminated duplicates are kept.
    """
    contamination_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return filter_documents(
        docs, contamination_df.withColumn("kept", ~col("contaminated"))
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences. Null text produces only the end token."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", drop_unclear_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
