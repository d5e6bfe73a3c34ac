"""Extraction from a document store's JSON Lines export."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    lit,
    regexp_replace,
    split,
    transform,
    try_add,
    try_multiply,
    unix_micros,
    when,
)

from tiffin.functions.canonical import with_canonical_json
from tiffin.functions.payloads import is_json_object
from tiffin.operators.batches import Cursor, TimestampWatermark, filter_after_cursor
from tiffin.session import configure_session, materialize
from tiffin.sources.landing import WHOLE_DOCUMENT

CORRUPT_RECORD_SCHEMA = "file string, line string"

# Extended JSON type wrappers. These never match inside strings, where quotes are escaped.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
_NUMBER_KEY_PATTERN = r"number(?:Int|Long|Double|Decimal)"
_NUMBER_ENTRY_PATTERN = rf'{_NUMBER_KEY_PATTERN}"\s*:\s*"({_NUMBER})"'
_TEXT_ENTRY_PATTERN = rf'(?:oid|{_NUMBER_KEY_PATTERN})"\s*:\s*({_STRING})'
_WRAPPED_VALUE_PATTERN = (
    rf'\{{\s*"\$(?:{_NUMBER_ENTRY_PATTERN}|{_TEXT_ENTRY_PATTERN})\s*\}}'
)
_WRAPPED_DATE_PATTERN = r'\{\s*"\$date"\s*:\s*(?:"([^"\\]*)"|(-?\d+))\s*\}'

# Valid JSON never contains this raw control character, so it can safely delimit timestamps.
_PART_DELIMITER = "\x01"


@dataclass(frozen=True)
class ParsedExport:
    """Valid records (`sound`: declared fields and JSON `text`) and corrupt records (`damaged`)."""

    sound: DataFrame
    damaged: DataFrame

    @property
    def documents(self) -> DataFrame:
        """The declared fields of the valid records."""
        return self.sound.select("fields.*")

    def whole_documents(self, exclude: Sequence[str] = ()) -> DataFrame:
        """Return the declared fields, plus canonical JSON of all fields not in `exclude`."""
        canonical_df = with_canonical_json(self.sound, "text", WHOLE_DOCUMENT, exclude)
        return canonical_df.select("fields.*", WHOLE_DOCUMENT)


def _format_utc_timestamp(value: Column) -> Column:
    """Format epoch millis or an ISO string as UTC `yyyy-MM-dd HH:mm:ss[.ffffff]`, else null."""
    has_timezone = value.rlike(r"[T ].*(Z|[+-]\d\d(:?\d\d)?)$")
    ts = (
        when(has_timezone, value)
        .otherwise(concat(value, lit("Z")))
        .try_cast("timestamp")
    )
    micros = when(
        value.rlike(r"^-?\d+$"), try_multiply(value.try_cast("long"), lit(1000))
    ).otherwise(unix_micros(ts))
    since_epoch = micros * expr("INTERVAL '0.000001' SECOND")
    return try_add(expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), since_epoch).cast(
        "string"
    )


def _unwrap_extended_json(line: Column) -> Column:
    """Strip type wrappers and return an array of alternating JSON fragments and timestamps."""
    unwrapped = regexp_replace(line, _WRAPPED_VALUE_PATTERN, "$1$2")
    parts = split(
        regexp_replace(
            unwrapped,
            _WRAPPED_DATE_PATTERN,
            f'"{_PART_DELIMITER}$1$2{_PART_DELIMITER}"',
        ),
        _PART_DELIMITER,
    )
    formatted_parts = transform(
        parts,
        lambda part, i: coalesce(when(i % 2 == 1, _format_utc_timestamp(part)), part),
    )
    return when(line.contains('"$'), formatted_parts).otherwise(array(line))


def read_export(
    spark: SparkSession, paths: str | list[str], schema: str
) -> ParsedExport:
    """Parse each line once with the declared schema, keeping its JSON text for undeclared fields.

    A line that is not a single JSON object, or that has a declared field of the wrong type, is
    treated as corrupt and yields no partial document. Blank lines are skipped. At any nesting
    level, Extended JSON ids become strings, numbers become exact numeric values and dates become
    UTC timestamps, which are truncated to seconds in the text but not in the declared fields.
    """
    line = col("value")
    json_options = {"columnNameOfCorruptRecord": "_fault"}
    parsed = from_json(
        array_join("parts", ""), f"{schema}, _fault string", json_options
    )
    truncate_expr = (
        "transform(parts, (p, at) -> if(at % 2 = 1, substring_index(p, '.', 1), p))"
    )
    lines = materialize(
        configure_session(spark)
        .read.text(paths)
        .filter(line.rlike(r"\S"))
        .select(col("_metadata.file_path").alias("file"), line)
        .withColumn("parts", _unwrap_extended_json(line))
        .withColumn("fields", parsed)
        .withColumn("is_sound", col("fields._fault").isNull() & is_json_object(line))
        .select(
            col("fields").dropFields("_fault").alias("fields"),
            expr(f"array_join({truncate_expr}, '') AS text"),
            expr("if(is_sound, NULL, struct(file, value AS line)) AS damage"),
        )
    )
    return ParsedExport(
        sound=lines.filter("damage IS NULL").drop("damage"),
        damaged=lines.filter("damage IS NOT NULL").select("damage.*"),
    )


def extract_documents(
    spark: SparkSession,
    export_dir: str,
    schema: str,
    cursor: Cursor,
    quarantine_dir: str,
) -> DataFrame:
    """Return documents updated after the cursor, as declared fields plus the full JSON.

    Each corrupt line of a file is written to `quarantine_dir` once, even if the file is reread.
    """
    export = read_export(spark, export_dir, schema)
    export.damaged.limit(0).write.mode("ignore").parquet(quarantine_dir)
    new_corrupt_df = export.damaged.subtract(
        spark.read.schema(CORRUPT_RECORD_SCHEMA).parquet(quarantine_dir)
    )
    new_corrupt_df.write.mode("append").parquet(quarantine_dir)
    return filter_after_cursor(
        export.whole_documents(), [TimestampWatermark("update_ts")], cursor
    )
