"""Schema drift profiling: the JSON paths and types in payloads, and when each first appeared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    regexp_replace,
    when,
)

from tiffin.functions.payloads import is_json_object
from tiffin.operators.conform import union_all
from tiffin.session import materialize_with_metrics, repartition_if_small
from tiffin.sources.landing import FEED_TABLES, LandingZone

_JSON_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Group 1 captures everything before the next string value (not a key) or number, respectively.
_NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]++|{_JSON_STRING_PATTERN}(?=\s*+:))*+){_JSON_STRING_PATTERN}'
)
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|{_JSON_STRING_PATTERN})*+)[\d-][\d.eE+-]*+'

_JSON_TYPE_EXPR = """CASE left(to_json(value), 1)
    WHEN '{' THEN 'object'
    WHEN '[' THEN 'array'
    WHEN '"' THEN 'string'
    WHEN '0' THEN 'number'
    WHEN 'n' THEN 'null'
    ELSE 'boolean'
END"""


def payload_shape(text: Column) -> Column:
    """Normalize valid JSON to its shape by replacing string values with "" and numbers with 0."""
    return regexp_replace(
        regexp_replace(text, _NEXT_STRING_VALUE_PATTERN, '$1""'),
        _NEXT_NUMBER_PATTERN,
        "$10",
    )


def _flatten_json_paths(shapes: DataFrame) -> DataFrame:
    """Flatten each `shape` to one row per non-root value, with its `path` and `json_type`.

    Shapes are exploded one nesting level at a time, until no objects or arrays remain.
    """
    is_container = col("json_type").isin("object", "array")
    containers = shapes.selectExpr(
        "origin", "CAST(NULL AS string) AS parent_path", "parse_json(shape) AS parent"
    )
    levels = []
    while True:
        children = shapes.sparkSession.tvf.variant_explode(col("parent").outer())
        level, metrics = materialize_with_metrics(
            containers.lateralJoin(children).selectExpr(
                "origin",
                "if(key IS NULL, parent_path || '[]', concat_ws('.', parent_path, key)) AS path",
                f"{_JSON_TYPE_EXPR} AS json_type",
                "value",
            ),
            containers=count_if(is_container),
        )
        levels.append(level.drop("value"))
        if not metrics["containers"]:
            return union_all(levels)
        containers = level.filter(is_container).selectExpr(
            "origin", "path AS parent_path", "value AS parent"
        )


def profile_shapes(payloads: DataFrame) -> DataFrame:
    """Profile JSON paths, given one row of `source_table`, `seen_at` and `shape` per payload.

    Shapes have low cardinality, so payloads are aggregated by shape first and only the
    distinct shapes are flattened.
    """
    shapes = (
        payloads.groupBy("source_table", "shape")
        .agg(
            count("*").alias("payloads"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
        )
        .selectExpr(
            "shape",
            "struct(sha2(shape, 256), source_table, payloads, first_seen, last_seen) AS origin",
        )
    )
    return (
        _flatten_json_paths(shapes)
        .groupBy("origin", "path", "json_type")
        .agg(count("*").alias("per_payload"))
        .groupBy("origin.source_table", "path", "json_type")
        .agg(
            expr("sum(per_payload * origin.payloads)").alias("value_count"),
            F.sum("origin.payloads").alias("payload_count"),
            F.min("origin.first_seen").alias("first_seen"),
            F.max("origin.last_seen").alias("last_seen"),
        )
    )


def payload_field_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the JSON paths and types in valid payloads, with counts and first/last seen times."""
    sources = LandingZone(spark, source_dir)

    def extract_shapes(
        table_name: str, id_col: str, ts_col: str, payload_col: str
    ) -> DataFrame:
        payload = col(payload_col)
        shape = when(is_json_object(payload), array(payload_shape(payload)))
        return repartition_if_small(sources[table_name]).select(
            lit(table_name).alias("source_table"),
            col(id_col).alias("row_id"),
            col(ts_col).alias("seen_at"),
            explode(shape).alias("shape"),
        )

    event_shapes = extract_shapes("bonus_outbox", "id", "event_ts", "event_value")
    feed_shapes = union_all(
        extract_shapes(name, "read_seq", "fetched_at", "item") for name in FEED_TABLES
    )
    return profile_shapes(event_shapes.unionByName(feed_shapes.distinct()))
