"""LSH band buckets, bitmaps and Jaccard similarity over the character shingles of lines.

Each is defined as a column expression. Spark interprets the lambdas in those expressions, so for
a full corpus `build_bucket_table` and `build_bitmap_table` compute the same values as aggregates,
which support codegen. A line's shingles are aggregated within one task and are never shuffled.
"""

from __future__ import annotations

import random
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    call_function,
    coalesce,
    concat,
    count,
    explode_outer,
    expr,
    length,
    lit,
    octet_length,
    size,
    when,
    xxhash64,
)

from tiffin.llm.frames import broadcast_if_small, stored, materialize_with_count

# Number of 64-bit words in a line's bitmap.
BITMAP_WORDS = 16

# Shingles per input row of the signature aggregation. Batching them reduces buffer updates.
_SHINGLES_PER_ROW = 24

# Expected number of ranks per line below the ceiling used in the first MinHash pass.
_LOW_RANKS = 12


@dataclass(frozen=True)
class LineSimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for finding near-duplicate lines.

    A pair with similarity s shares a bucket with probability 1 - (1 - s^band_rows)^bands: by
    default 0.998 at the threshold and 0.99999 at 0.9. A line with fewer than `shingle_chars`
    code points is treated as a single shingle.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 12
    band_rows: int = 4


def _fixed_width_sql(line: str) -> str:
    """Return SQL that encodes a line at four bytes per character, for constant-time indexing."""
    return f"encode(`{line}`, 'UTF-32')"


def _last_shingle_start_sql(similarity: LineSimilarityConfig) -> str:
    """Return SQL for the byte position of the last shingle in the fixed-width line `chars`."""
    return f"greatest(length(chars) - {4 * similarity.shingle_chars - 1}, 1)"


def _shingle_hash_sql(start_sql: str, similarity: LineSimilarityConfig) -> str:
    return f"xxhash64(substring(chars, {start_sql}, {4 * similarity.shingle_chars}))"


def _all_shingle_hashes_sql(
    encoded_sql: str, similarity: LineSimilarityConfig, char_bytes: int = 4
) -> str:
    """Return SQL that hashes every shingle of a fixed-width line, including duplicates."""
    width = char_bytes * similarity.shingle_chars
    starts = f"sequence(1, greatest(length(chars) - {width - 1}, 1), {char_bytes})"
    hashes = f"transform({starts}, start -> xxhash64(substring(chars, start, {width})))"
    return f"transform(array({encoded_sql}), chars -> {hashes})[0]"


def _rank_templates(similarity: LineSimilarityConfig) -> list[list[str]]:
    """Return a SQL template per signature band and row that maps a shingle hash to its rank.

    Each band uses different hash bits as its high bits, so bands differ even with few shingles.
    The seed is applied before the shift because Spark would otherwise extract the shift shared
    by a band's rows into a function call.
    """
    rng = random.Random(0)
    rows = range(similarity.band_rows)
    return [
        [
            f"shiftleft({{}} ^ {(rng.getrandbits(64) - 2**63) >> shift}L, {shift})"
            for _ in rows
        ]
        for shift in (3 * band % 36 for band in range(similarity.bands))
    ]


def band_buckets(line: str, similarity: LineSimilarityConfig) -> Column:
    """Return one bucket id per MinHash signature band for the non-null column named by `line`."""
    bands = [
        ", ".join(
            f"array_min(transform(hashes, h -> {rank.format('h')}))" for rank in band
        )
        for band in _rank_templates(similarity)
    ]
    buckets = f"array({', '.join(f'xxhash64({band})' for band in bands)})"
    hashes = _all_shingle_hashes_sql(_fixed_width_sql(line), similarity)
    return expr(f"transform(array({hashes}), hashes -> {buckets})[0]")


def _compute_signatures(
    lines: DataFrame,
    similarity: LineSimilarityConfig,
    ceiling_sql: str,
    per_row: int = _SHINGLES_PER_ROW,
) -> DataFrame:
    """Compute each line's `size`, `buckets` and `found` (all minima are below the ceiling).

    `ceiling_sql` may reference `size`, which is about four times the shingle count. The query plan
    and its generated code grow with `per_row`, the number of shingles per aggregation input row.
    """
    # Lines are cheaper to shuffle than their minima, so repartition first and aggregate locally.
    lines = lines.repartition("line_id")
    starts = lines.selectExpr(
        "line_id", f"{_fixed_width_sql('line')} AS chars"
    ).selectExpr(
        "*",
        f"{_last_shingle_start_sql(similarity)} AS size",
        f"explode(sequence(1, {_last_shingle_start_sql(similarity)}, {4 * per_row})) AS start",
    )
    hashes = {
        f"h{i}": expr(_shingle_hash_sql(f"least(start + {4 * i}, size)", similarity))
        for i in range(per_row)
    }
    bands = [
        {f"min_{band}_{row}": rank for row, rank in enumerate(ranks)}
        for band, ranks in enumerate(_rank_templates(similarity))
    ]
    min_hashes = {
        name: expr(
            f"min(least(ceiling, {', '.join(map(rank.format, hashes))})) AS {name}"
        )
        for band in bands
        for name, rank in band.items()
    }
    return (
        starts.withColumns({**hashes, "ceiling": coalesce(expr(ceiling_sql), lit(0))})
        .groupBy("line_id")
        .agg(
            F.max("size").alias("size"),
            F.max("ceiling").alias("ceiling"),
            *min_hashes.values(),
        )
        .select(
            "line_id",
            "size",
            array(*(xxhash64(*band) for band in bands)).alias("buckets"),
            expr(f"array_max(array({', '.join(min_hashes)})) < ceiling AS found"),
        )
    )


def build_bucket_table(lines: DataFrame, similarity: LineSimilarityConfig) -> DataFrame:
    """Return `size` and `buckets` (the `band_buckets` of `line`) for each `line_id`.

    The first pass uses a low ceiling so that nearly every comparison has the same outcome, which
    branch prediction makes much faster. Lines with minima above the ceiling, mostly repetitive
    ones, are recomputed without it.
    """
    ceiling_sql = (
        f"bigint((least({4 * _LOW_RANKS}D / size, 0.999999D) - 0.5D) * {2**64}D)"
    )
    first_pass, miss_count = materialize_with_count(
        _compute_signatures(lines, similarity, ceiling_sql), "NOT found"
    )
    if not miss_count:
        return first_pass.drop("found")
    missed_ids = broadcast_if_small(
        first_pass.filter("NOT found").select("line_id"), miss_count
    )
    missed_lines = lines.join(missed_ids, "line_id", "left_semi")
    second_pass = stored(
        _compute_signatures(missed_lines, similarity, f"{2**63 - 1}L", per_row=2)
    )
    return first_pass.filter("found").union(second_pass).drop("found")


def _flipped_bit_sql(word_index: int) -> str:
    """Return SQL for the bit that the hash `shingle` flips in a bitmap word, or 0 if none."""
    in_word = f"pmod(shiftright(shingle, 6), {BITMAP_WORDS}) = {word_index}"
    return f"if({in_word}, shiftleft(1L, int(shingle & 63)), 0L)"


def shingle_bitmap(line: str, similarity: LineSimilarityConfig) -> Column:
    """Return a line's count of distinct `shingles` and a bitmap in which each flips one bit.

    Shared shingles cancel out, so the Hamming distance between two bitmaps (`word_0`, `word_1`,
    ...) is a lower bound on the number of shingles in which the lines differ (Sandes, Teodoro
    and Melo, "Bitmap filter", 2020).
    """
    words = ", ".join(
        f"aggregate(hashes, 0L, (word, shingle) -> word ^ {_flipped_bit_sql(i)}) AS word_{i}"
        for i in range(BITMAP_WORDS)
    )
    hashes = array_distinct(
        expr(_all_shingle_hashes_sql(_fixed_width_sql(line), similarity))
    )
    bitmap = expr(f"hashes -> struct(bigint(size(hashes)) AS shingles, {words})")
    return call_function("transform", array(hashes), bitmap)[0]


def build_bitmap_table(lines: DataFrame, similarity: LineSimilarityConfig) -> DataFrame:
    """Return the `shingle_bitmap` fields of `line` for each `line_id`."""
    words = [
        expr(f"bit_xor({_flipped_bit_sql(i)}) AS word_{i}") for i in range(BITMAP_WORDS)
    ]
    hashes = array_distinct(
        expr(_all_shingle_hashes_sql(_fixed_width_sql("line"), similarity))
    )
    return (
        lines.select("line_id", hashes.alias("hashes"))
        # With a plain explode, the optimizer would add a non-empty filter that rehashes every line.
        .select("line_id", explode_outer("hashes").alias("shingle"))
        .groupBy("line_id")
        .agg(count("*").alias("shingles"), *words)
    )


def are_similar(line_a: str, line_b: str, similarity: LineSimilarityConfig) -> Column:
    """Check whether the Jaccard similarity of two lines' full shingle sets meets the threshold.

    Shingles are compared by their 64-bit hashes.
    """
    threshold = Fraction(similarity.threshold).limit_denominator()
    combined = concat(line_a, line_b)
    is_ascii = length(combined) == octet_length(combined)
    a, b = (
        when(
            is_ascii,
            expr(
                _all_shingle_hashes_sql(f"binary(`{line}`)", similarity, char_bytes=1)
            ),
        ).otherwise(expr(_all_shingle_hashes_sql(_fixed_width_sql(line), similarity)))
        for line in (line_a, line_b)
    )
    union_size = size(array_union(a, b)).cast("long")

    def meets_threshold(a: Column, b: Column) -> Column:
        overlap = size(a) - union_size + size(b)
        return overlap * threshold.denominator >= union_size * threshold.numerator

    # Duplicates can only inflate the overlap, so the first check safely prunes most dissimilar pairs.
    return meets_threshold(a, b) & meets_threshold(array_distinct(a), array_distinct(b))
