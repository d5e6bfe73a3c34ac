"""Near-duplicate document detection with SimHash (Charikar, 2002).

Fingerprints are deduplicated before the search, so exact duplicates add no search cost.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from tiffin.llm.frames import sanitize_text, seniority, stored
from tiffin.llm.hamming import BITS, find_hamming_edges
from tiffin.llm.unionfind import map_to_roots, union_find
from tiffin.operators.keys import salted_join
from tiffin.session import repartition_if_small

HASH_SEED = 42

# Batch size for counting set bits, chosen so that each count fits in 16 bits.
_SHINGLES_PER_BATCH = 65_535


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit value whose bits are set in over half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Text with fewer than
    `shingle_words` words forms a single shingle, and text with no words returns 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    hashes = np.fromiter(digests, "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        hash_bytes = hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
        bit_counts += (
            np.unpackbits(hash_bytes).reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, distance: int = 4
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming `distance`.

    Null and blank texts have fingerprint 0 and are matched like any other. Each component keeps
    its smallest `doc_id`; null ids sort last, and only one copy of a duplicate row is kept.

    Returns one row per input row: `doc_id`, `row_key`, `fingerprint`, `component_id` (the id
    of the retained document) and `kept`.
    """

    @arrow_udf("BIGINT")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    hashed_docs = stored(
        repartition_if_small(docs.select("doc_id", "text")).select(
            seniority(),
            simhash_udf(sanitize_text("text").cast("binary")).alias("fingerprint"),
        )
    )
    nodes = stored(
        hashed_docs.groupBy("fingerprint").agg(F.min("seniority").alias("first"))
    )
    roots = union_find(find_hamming_edges(nodes, distance))
    components = stored(
        map_to_roots(nodes.withColumn("root", col("fingerprint")), "root", roots)
    )
    canonical_docs = components.groupBy("root").agg(F.min("first").alias("leader"))
    canonical_lookup = salted_join(
        components.drop("first"), canonical_docs, "root", "fingerprint"
    )
    return salted_join(
        hashed_docs, canonical_lookup, "fingerprint", "seniority"
    ).selectExpr(
        "seniority.row_key.doc_id",
        "seniority.row_key",
        "fingerprint",
        "leader.row_key.doc_id AS component_id",
        "seniority = leader AS kept",
    )
