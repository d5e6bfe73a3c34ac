"""Union-find over an edge list, using only DataFrame operations.

Each iteration hooks every root to its smallest neighbour, compresses paths by pointer jumping,
and rewrites the edges to connect the new roots. Neighbourhoods are only ever aggregated to their
minimum, and both sides of each join read directly from a shuffle, so adaptive query execution
can split the skewed partition of a giant component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tiffin.llm.frames import stored, materialize_with_count

# Pointer jumps per materialization. All reuse the same shuffle or broadcast of the parent table.
_POINTER_JUMPS = 4


def map_to_roots(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its root."""
    root_lookup = roots.select(col("node").alias(node_col), col("root").alias("_root"))
    joined = df.join(root_lookup, node_col, "left")
    return joined.withColumn(node_col, coalesce("_root", node_col)).select(*df.columns)


def _materialize_pending_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    normalized = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS a", "least(a, b) AS b"
    )
    return materialize_with_count(normalized.distinct())


def _compress_paths(parents: DataFrame) -> DataFrame:
    parents, changed = stored(parents), True
    while changed:
        updated = parents
        for _ in range(_POINTER_JUMPS):
            updated = map_to_roots(
                updated.withColumn("parent", col("root")), "root", parents
            )
        parents, changed = materialize_with_count(updated, "root != parent")
    return parents.drop("parent")


def union_find(edges: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `edges` has two node columns; direction, duplicates and self-loops are ignored. Pass a
    previous result as `roots` to add the edges to it incrementally.
    """
    edges = edges.toDF("a", "b")
    parents = roots = edges.toDF("node", "root").limit(0) if roots is None else roots
    while True:
        edges, edge_count = _materialize_pending_edges(
            map_to_roots(map_to_roots(edges, "a", parents), "b", parents)
        )
        if not edge_count:
            return stored(roots)
        parents = _compress_paths(
            edges.groupBy("a").agg(F.min("b")).toDF("node", "root")
        )
        roots = map_to_roots(roots, "root", parents).unionByName(parents)
