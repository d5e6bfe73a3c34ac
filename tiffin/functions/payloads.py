"""Strict, typed access to JSON payloads using only built-in Spark functions.

A payload is parsed once into a struct of VARIANT fields. Each field keeps its JSON type, so
converters can distinguish strings from numbers, and a malformed value does not affect other
fields. Converters return null for a value that is missing, JSON null or of the wrong type.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    inline,
    is_variant_null,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    substring_index,
    to_json,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)

TEXT = "string"
INTEGER = "int"
BIG_ID = "bigint"
MONEY = "decimal(14,2)"
TIME = "timestamp_ntz"

# Maps field names to data types; a nested mapping declares an array of objects.
Fields = Mapping[str, "str | Fields"]

# Both patterns match against a value's serialised JSON.
_QUOTED_NUMBER = r'^"(-?\d+(?:\.\d+)?)"$'
_TIME = r'^"(\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)"$'

# VARIANT stores a numeric literal with an exponent or over 38 digits as a double, which is exact
# to only 15 digits. The pattern matches each excess digit of such a literal outside strings: either
# right after the previous match, or after skipping strings, other text and other numbers.
_FIRST_DIGITS = r"(?=[\d.]{39}|[\d.]++[eE])[0.]*+[1-9](?:\.?\d){14}\.?"
_SKIPPED_PREFIX = rf'(?:"(?:[^"\\]++|\\.)*+"|[^"\d]++|(?!{_FIRST_DIGITS}\d)[\d.]++)*+'
_EXCESS_DIGIT = rf"\G(?<kept>(?<=\d)\.?|{_SKIPPED_PREFIX}{_FIRST_DIGITS})\d"


def has_long_numeral(text: Column) -> Column:
    """Check whether the JSON may contain a number of over 15 digits, ignoring quoted ids."""
    return text.rlike(r'[:,\[](?! ?")\s*+-?[\d.]{16}')


def _truncate_long_numerals(text: Column) -> Column:
    """Truncate numbers that would be rounded to a double to 15 significant digits.

    Money and integer values depend only on their first 15 digits, so they then convert exactly.
    """
    truncated = regexp_replace(text, _EXCESS_DIGIT, "${kept}0")
    return when(has_long_numeral(text), truncated).otherwise(text)


def _parse_with_sentinel(text: Column, normalized: Column | None = None) -> Column:
    """Parse `[text, hash of text]`, using `normalized` as the first element if it is given.

    Spark's parsers stop after the first value and ignore trailing content. The hash acts as a
    sentinel: it is the second element only if the text is exactly one JSON value.
    """
    value = text if normalized is None else normalized
    sentinel = xxhash64(text).cast("string")
    return try_parse_json(concat(lit("["), value, lit(","), sentinel, lit("]")))


def _is_sentinel_intact(parsed: Column, text: Column) -> Column:
    return try_variant_get(parsed, "$[1]", "bigint").eqNullSafe(xxhash64(text))


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON value of any type."""
    return _is_sentinel_intact(_parse_with_sentinel(text), text)


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON object."""
    return text.rlike(r"^\s*\{") & is_json(text)


def _untyped_struct_schema(fields: Fields) -> str:
    field_ddls = (
        f"`{name}`: "
        + (
            "variant"
            if isinstance(dtype, str)
            else f"array<{_untyped_struct_schema(dtype)}>"
        )
        for name, dtype in fields.items()
    )
    return f"struct<{', '.join(field_ddls)}>"


def _has_numbers(fields: Fields) -> bool:
    dtypes = fields.values()
    return any(
        t not in (TEXT, TIME) if isinstance(t, str) else _has_numbers(t) for t in dtypes
    )


def with_json(
    df: DataFrame,
    json_col: str,
    output_col: str,
    dtype: str,
    normalized: Column | None = None,
) -> DataFrame:
    """Parse `json_col` into `output_col`; null unless it is exactly one value of type `dtype`."""
    text, parsed = col(json_col), col("_fenced")
    value = when(
        _is_sentinel_intact(parsed, text), try_variant_get(parsed, "$[0]", dtype)
    )
    # The generator blocks predicate pushdown, so filters cannot repeat the parse for each field.
    return (
        df.withColumn("_fenced", _parse_with_sentinel(text, normalized))
        .withColumn(output_col, F.explode(array(value)))
        .drop("_fenced")
    )


def with_payload(df: DataFrame, json_col: str, fields: Fields) -> DataFrame:
    """Add a `payload` struct holding the declared fields of `json_col` as VARIANT values.

    The struct is null unless the text is exactly one JSON object. An array field is null if its
    value is not a JSON array, and an array element is null if it is not an object.
    """
    normalized = (
        _truncate_long_numerals(col(json_col)) if _has_numbers(fields) else None
    )
    return with_json(
        df, json_col, "payload", _untyped_struct_schema(fields), normalized
    )


def is_missing(value: Column) -> Column:
    """Check whether a field is absent or JSON null."""
    return value.isNull() | is_variant_null(value)


def _number_text(value: Column) -> Column:
    """Return a number as a string; other values yield a string that fails any numeric cast."""
    text = to_json(value)
    return when(
        text.startswith('"'), regexp_extract(text, _QUOTED_NUMBER, 1)
    ).otherwise(text)


def is_number(value: Column) -> Column:
    """Check whether a field is a JSON number or a string containing only a plain decimal."""
    return _number_text(value).rlike(r"^-?\d") | (schema_of_variant(value) == "DOUBLE")


def as_text(value: Column) -> Column:
    """Extract a JSON string, decoding its escape sequences."""
    return when(schema_of_variant(value) == "STRING", variant_get(value, "$", TEXT))


def as_money(value: Column) -> Column:
    """Round a number to two decimal places, half away from zero; null on overflow."""
    return _number_text(value).try_cast(MONEY)


def as_integer(value: Column) -> Column:
    """Truncate a number toward zero to a 32-bit integer; null on overflow."""
    number = _number_text(value)
    truncated = when(number.contains("E"), number).otherwise(
        substring_index(number, ".", 1)
    )
    return truncated.try_cast("double").try_cast(INTEGER)


def as_big_id(value: Column) -> Column:
    """Convert a number to a 64-bit integer; null if it is fractional or overflows."""
    number = _number_text(value).try_cast("decimal(38,18)")
    return when(number % 1 == 0, number.try_cast(BIG_ID))


def as_time(value: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss`, with a space or `T` and up to six fractional digits."""
    return regexp_extract(to_json(value), _TIME, 1).try_cast(TIME)


def as_list(value: Column, fields: Fields) -> Column:
    """Cast a JSON array to an array of structs, leaving the declared fields as VARIANT values."""
    return value.try_cast(f"array<{_untyped_struct_schema(fields)}>")


CONVERTERS: Mapping[str, Callable[[Column], Column]] = {
    TEXT: as_text,
    INTEGER: as_integer,
    BIG_ID: as_big_id,
    MONEY: as_money,
    TIME: as_time,
}


def with_typed_columns(
    df: DataFrame, struct: str, fields: Fields, *names: str
) -> DataFrame:
    """Add the named VARIANT fields of a struct (all by default) as typed columns.

    A generator emits the columns, so each is converted once however many filters reference it.
    """
    typed_cols = [
        CONVERTERS[fields[name]](col(f"{struct}.{name}")).alias(name)
        for name in names or fields
    ]
    typed_df = df.withColumn("_typed", F.struct(*typed_cols))
    return typed_df.select("*", inline(array("_typed"))).drop("_typed")


def explode_elements(
    df: DataFrame, array_col: str, *, keep_null_lists: bool = False
) -> DataFrame:
    """Explode an array into one row per `element`, with its 1-based position as `line_no`.

    With `keep_null_lists`, a null array yields one row with `line_no` 0, so that it can be
    reported. An empty array never yields a row.
    """
    if keep_null_lists:
        df = df.filter(f"{array_col} IS NULL OR size({array_col}) > 0")
    explode = posexplode_outer if keep_null_lists else posexplode
    exploded_df = df.select("*", explode(array_col).alias("line_no", "element"))
    return exploded_df.withColumn("line_no", expr("coalesce(line_no + 1, 0)"))
