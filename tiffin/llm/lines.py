"""Fuzzy line deduplication with MinHash LSH, using only DataFrame operations.

Exact duplicates are merged first. Distinct lines that match in a band of their MinHash signatures
share a bucket, and are linked if the exact Jaccard similarity of their character shingles meets
the threshold. The connected components are computed without enumerating all such pairs: each line
is compared with its most likely match, and then only with lines that are still in another
component and pass a lossless bitmap filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    ltrim,
    max_by,
    min_by,
    monotonically_increasing_id,
    sort_array,
    split,
    struct,
    when,
)

from tiffin.llm.frames import (
    broadcast_if_small,
    sanitize_text,
    row_key,
    stored,
    materialize_with_count,
    materialize_with_metrics,
)
from tiffin.llm.shingles import (
    BITMAP_WORDS,
    LineSimilarityConfig,
    are_similar,
    build_bitmap_table,
    build_bucket_table,
)
from tiffin.llm.unionfind import map_to_roots, union_find

# Buckets with more lines than this also use a fallback pivot (the `deputy` column).
_LARGE_BUCKET_THRESHOLD = 16

# Approximate number of lines per tile when comparing lines within a bucket.
_TILE_LINES = 128

# Duplicate rows are restored in chunks of this size to keep array sizes bounded.
_DUPLICATE_CHUNK_SIZE = 1 << 16


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct line with the position of its `first` occurrence.

    Blank lines are not merged across positions and get no `line_id`. The same applies to each
    document's header row, at line -1, which holds its `n_lines` and number of `copies`.
    """
    lines = docs.select(
        row_key(),
        when(col("text").isNotNull(), split(sanitize_text("text"), "\n")).alias(
            "lines"
        ),
    )
    numbered_lines = lines.selectExpr(
        "row_key",
        "coalesce(array_size(lines), 0) AS n_lines",
        "posexplode(array_prepend(coalesce(lines, array()), '')) AS (at, line)",
    )
    position = struct("row_key", (col("at") - 1).alias("line_no"))
    is_blank = ltrim("line", lit(" \t\v\f\r")) == ""
    return (
        numbered_lines.groupBy("line", when(is_blank, position).alias("apart"))
        .agg(
            F.min(position).alias("first"),
            F.max("n_lines").alias("n_lines"),
            count("*").alias("copies"),
        )
        .withColumn(
            "line_id", when(col("apart").isNull(), monotonically_increasing_id())
        )
        .drop("apart")
    )


def _find_shared_buckets(
    lines: DataFrame, config: LineSimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the members of each multi-line `bucket`, with the bucket's `count` and `pivot`.

    The pivot is the member with the largest total bucket size. Among edited copies of a line, or
    lines that share a passage, this is the most central one. In case it is an outlier instead,
    a pseudorandom member serves as the fallback pivot (`deputy`).

    Also returns the subset of `lines` that belongs to any such bucket.
    """
    bucketed_lines = build_bucket_table(lines, config)
    entries = bucketed_lines.select(
        "line_id", "size", explode("buckets").alias("bucket")
    )
    shared_buckets, n_shared = materialize_with_count(
        entries.groupBy("bucket").count().filter("count > 1")
    )
    centrality = F.sum("count").over(Window.partitionBy("line_id"))
    members, metrics = materialize_with_metrics(
        entries.join(broadcast_if_small(shared_buckets, n_shared), "bucket").withColumn(
            "company", centrality
        ),
        lines=approx_count_distinct("line_id"),
    )
    member_ids = broadcast_if_small(
        members.select("line_id").distinct(), metrics["lines"]
    )
    pivot = expr("max_by(line_id, struct(company, -size, line_id)) AS pivot")
    fallback_pivot = expr("min_by(line_id, xxhash64(line_id)) AS deputy")
    pivots = stored(members.groupBy("bucket").agg(pivot, fallback_pivot))
    members = stored(
        members.select("bucket", "line_id", "count").join(pivots, "bucket")
    )
    return members, stored(lines.join(member_ids, "line_id", "left_semi"))


def _build_line_profiles(
    members: DataFrame, lines: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Return each line's bitmap and `buckets`, considering only buckets of more than two lines."""
    eligible_members = members.filter("count > 2")
    return build_bitmap_table(
        lines.join(eligible_members, "line_id", "left_semi"), config
    ).join(
        eligible_members.groupBy("line_id").agg(
            collect_list("bucket").alias("buckets")
        ),
        "line_id",
    )


def _hamming_distance_sql(step: int = 1) -> str:
    """Build SQL for the Hamming distance of profiles `x` and `y` over every `step`-th word."""
    word_indices = range(0, BITMAP_WORDS, step)
    return (
        f"({' + '.join(f'bit_count(x.word_{i} ^ y.word_{i})' for i in word_indices)})"
    )


def _is_dissimilar_sql(config: LineSimilarityConfig) -> str:
    """Build a SQL predicate that is true if profiles `x` and `y` prove their lines dissimilar."""
    max_ratio = (1 - config.threshold) / (1 + config.threshold) + 1e-9
    # Order the checks from cheapest to most expensive.
    lower_bounds = (
        "abs(x.shingles - y.shingles)",
        _hamming_distance_sql(step=2),
        _hamming_distance_sql(),
    )
    return " OR ".join(
        f"{bound} > (x.shingles + y.shingles) * {max_ratio}D" for bound in lower_bounds
    )


def _initial_candidate_pairs(
    members: DataFrame, profiles: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Pair the lines of two-line buckets, and lines of other buckets with their most common pivot.

    A line in a large bucket is also paired with the fallback pivot of its smallest large bucket.
    Pivots and fallback pivots that fail the bitmap filter are excluded.
    """
    non_pivots = members.filter("line_id != pivot")
    pivot_counts = non_pivots.filter("count > 2").groupBy("line_id", "pivot").count()
    large_bucket_members = members.filter(col("count") > _LARGE_BUCKET_THRESHOLD)
    pivot_pairs = (
        pivot_counts.groupBy("line_id")
        .agg(max_by("pivot", "count").alias("pivot"))
        .union(large_bucket_members.groupBy("line_id").agg(min_by("deputy", "count")))
        .join(profiles.selectExpr("line_id", "struct(*) AS x"), "line_id")
        .join(profiles.selectExpr("line_id AS pivot", "struct(*) AS y"), "pivot")
        .filter(f"NOT ({_is_dissimilar_sql(config)})")
        .select("line_id", "pivot")
    )
    return non_pivots.filter("count = 2").select("line_id", "pivot").union(pivot_pairs)


def _verify_pairs(
    pairs: DataFrame, lines: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Return the pairs of line ids that pass the exact similarity check."""
    # Filters are not pushed down through a generator, so the explode avoids shingling twice.
    return (
        pairs.toDF("a", "b")
        .filter("a != b")
        .distinct()
        .join(lines.toDF("b", "line_b"), "b")
        .join(lines.toDF("a", "line_a"), "a")
        .withColumn("verdict", are_similar("line_a", "line_b", config))
        .selectExpr("a", "b", "explode(array(verdict)) AS is_similar")
        .filter("is_similar")
        .select("a", "b")
    )


def _remaining_candidate_pairs(
    members: DataFrame,
    profiles: DataFrame,
    roots: DataFrame,
    config: LineSimilarityConfig,
) -> DataFrame:
    """Return cross-component candidate pairs (`a`, `b`) from buckets of more than two lines.

    At least one line of each pair is an outlier, meaning it is outside the pivot's component. Each
    pair is emitted once, for its first shared bucket, with a lower bound on its `distance`.
    """
    eligible_members = members.filter("count > 2").withColumn(
        "component", col("line_id")
    )
    with_roots = map_to_roots(
        map_to_roots(eligible_members, "component", roots), "pivot", roots
    )
    n_tiles = ceil(col("count") / _TILE_LINES)
    candidates = stored(
        with_roots.join(profiles, "line_id").withColumn("tiles", n_tiles)
    )

    outliers = candidates.filter("component != pivot").selectExpr(
        "bucket", "explode(sequence(0, tiles - 1)) AS tile", "struct(*) AS x"
    )
    tiled_members = candidates.selectExpr(
        "bucket", "pmod(xxhash64(line_id), tiles) AS tile", "struct(*) AS y"
    )
    is_candidate = f"""CASE
        WHEN y.component != y.pivot AND x.component >= y.component THEN false
        WHEN {_is_dissimilar_sql(config)} THEN false
        ELSE NOT exists(x.buckets, other -> other < x.bucket AND array_contains(y.buckets, other))
    END"""
    distance = f"{_hamming_distance_sql()} / (x.shingles + y.shingles) AS distance"
    pairs = outliers.join(tiled_members, ["bucket", "tile"]).filter(is_candidate)
    return pairs.selectExpr("x.line_id AS a", "y.line_id AS b", distance)


def _find_connected_components(
    members: DataFrame, lines: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Map each non-root line (`node`) to its `root`, the smallest id in its component."""
    profiles, n_lines = materialize_with_count(
        _build_line_profiles(members, lines, config)
    )
    initial_pairs = _initial_candidate_pairs(members, profiles, config)
    roots = union_find(_verify_pairs(initial_pairs, lines, config))

    pairs, n_pairs = materialize_with_count(
        _remaining_candidate_pairs(members, profiles, roots, config)
    )
    if not n_pairs:
        return roots
    # Verifying nearest neighbours first is only worthwhile if lines have multiple candidates.
    if n_pairs > n_lines:
        symmetric_pairs = pairs.union(pairs.select("b", "a", "distance"))
        nearest_pairs = symmetric_pairs.groupBy("a").agg(min_by("b", "distance"))
        roots = union_find(_verify_pairs(nearest_pairs, lines, config), roots)
        pair_roots = map_to_roots(
            pairs.selectExpr("a", "b", "a AS root_a", "b AS root_b"), "root_a", roots
        )
        pairs = map_to_roots(pair_roots, "root_b", roots).filter("root_a != root_b")
    return union_find(_verify_pairs(pairs.select("a", "b"), lines, config), roots)


def _reassemble_documents(lines: DataFrame, removed_positions: DataFrame) -> DataFrame:
    """Rebuild documents from their header rows and lines, excluding `removed_positions`.

    Each removal is encoded as a tombstone: a null line that sorts just before the line it deletes.
    """
    is_header = col("line_no") < 0
    entries = collect_list(when(~is_header, struct("line_no", "line")))
    is_retained = (
        "entry.line IS NOT NULL AND NOT get(entries, at - 1).line_no <=> entry.line_no"
    )
    return (
        lines.unionByName(removed_positions, allowMissingColumns=True)
        .select("first.*", "line", "n_lines", "copies")
        # A document's lines are spread across partitions, so map-side aggregation would gain little.
        .repartition("row_key")
        # The aggregation is sort-based, and a leading numeric key resolves most comparisons.
        .groupBy("row_key.text_hash", "row_key")
        .agg(
            F.max(when(is_header, col("n_lines"))).cast("long").alias("n_lines"),
            F.max(when(is_header, col("copies"))).alias("copies"),
            sort_array(entries).alias("entries"),
        )
        .selectExpr(
            "*", f"explode(sequence(1, copies, {_DUPLICATE_CHUNK_SIZE})) AS run"
        )
        .selectExpr(
            "*",
            f"explode(sequence(run, least(run + {_DUPLICATE_CHUNK_SIZE - 1}, copies))) AS copy",
        )
        .withColumn(
            "lines", expr(f"filter(entries, (entry, at) -> copy = 1 AND {is_retained})")
        )
        .selectExpr(
            "row_key.doc_id",
            "if(n_lines > 0, array_join(lines.line, '\\n'), NULL) AS text",
            "n_lines",
            "n_lines - size(lines) AS n_removed",
        )
    )


def remove_similar_lines(
    docs: DataFrame, config: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Remove exact and near-duplicate lines across the corpus, keeping one line per group.

    Text is split on line feeds and lines are compared verbatim. Each group keeps the first line
    of the smallest `doc_id`, with null ids last. Blank lines are kept, a null text has no lines
    and remains null, and duplicate rows after the first have all their lines removed.

    Returns one row per input row: `doc_id`, the remaining `text`, `n_lines` and `n_removed`.
    """
    lines = stored(_distinct_lines(docs))
    non_blank_lines = lines.filter("line_id IS NOT NULL").select(
        "line_id", "line", "first"
    )
    members, candidates = _find_shared_buckets(non_blank_lines, config)
    roots = _find_connected_components(members, candidates.drop("first"), config)
    positions = stored(
        map_to_roots(candidates.selectExpr("line_id AS root", "first"), "root", roots)
    )
    first_positions = positions.groupBy("root").agg(F.min("first").alias("first"))
    return _reassemble_documents(
        lines, positions.select("first").join(first_positions, "first", "left_anti")
    )
