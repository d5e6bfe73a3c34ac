"""Benchmark decontamination by winnowing, using only DataFrame operations.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum k-gram hash in each window of
`span` words. Two texts that share a window select the same k-gram from it, so joining on these
fingerprints finds every shared passage while looking up only a fraction of the k-grams. Each hit
is then extended to full windows and compared word for word, so hash collisions cannot cause false
positives.
"""

from __future__ import annotations

import string
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    array_prepend,
    array_remove,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    create_map,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tiffin.llm.frames import seniority, stored, materialize_with_metrics
from tiffin.operators.keys import salted_join
from tiffin.session import repartition_if_small

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())

# Each `marks` entry packs a k-gram's hash into the high 32 bits and its position into the low 32
# bits, so taking the minimum breaks hash ties by leftmost position.
_POSITION_MASK = (1 << 32) - 1

# Number of fingerprint bits used to prefilter the corpus. This bounds the broadcast size.
_PREFILTER_BITS = 24


def split_words(text: Column) -> Column:
    """Split text into words of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    normalized = translate(
        coalesce(text, lit("")),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(normalized, " "), "")


def _window_starts(items: Column, width: Column) -> Column:
    """Return the zero-based start position of each sliding window of `width` items."""
    last_start = size(items) - width
    return when(last_start >= 0, sequence(lit(0), last_start)).otherwise(
        array().cast("array<int>")
    )


def _winnow(texts: DataFrame) -> DataFrame:
    """Add a `marks` column with the winnowed fingerprints of each `span`-word window of `words`."""
    words = col("words")
    kgrams = col("grams")
    span = col("span")
    kgram_size = shiftright(span, 1) + 1
    window_size = span - kgram_size + 1

    def encode_kgram(start: Column) -> Column:
        digest = xxhash64(F.slice(words, start + 1, kgram_size))
        return digest.bitwiseAND(~_POSITION_MASK) + start

    minima = transform(
        _window_starts(kgrams, window_size),
        lambda i: array_min(F.slice(kgrams, i + 1, window_size)),
    )
    return (
        texts.withColumn(
            "grams", transform(_window_starts(words, kgram_size), encode_kgram)
        )
        .withColumn("marks", array_distinct(minima))
        .drop("grams")
    )


def _prefilter_key(fingerprint: Column) -> Column:
    return fingerprint.bitwiseAND((1 << _PREFILTER_BITS) - 1)


def _passage_struct(fingerprint: Column, words: Column) -> Column:
    text = array_join(words, " ")
    return struct(fingerprint.alias("fingerprint"), text.alias("text")).alias("passage")


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return every benchmark item window with the fingerprint that any matching text must have.

    Items shorter than `window` use the largest power of two that fits as their winnowing span.
    """
    width = col("width")
    windows = (
        benchmark.select("item_id", split_words(col("text")).alias("item_words"))
        .withColumn("width", least(size("item_words"), lit(window)))
        .filter(width > 0)
        .withColumn("start", explode(_window_starts(col("item_words"), width)))
        .select(
            col("item_id").cast("string"),
            width,
            F.slice("item_words", col("start") + 1, width).alias("words"),
            when(width == window, width)
            .otherwise(expr("shiftleft(1, length(bin(width)) - 1)"))
            .alias("span"),
        )
    )
    passage = _passage_struct(shiftright(get("marks", 0), 32), col("words"))
    return _winnow(windows).select("item_id", "width", "span", passage)


def _prefilter_documents(
    docs: DataFrame, windows: DataFrame, spans: list[int], window: int
) -> DataFrame:
    """Return one row per candidate fingerprint, plus one null-fingerprint row per document."""
    prefilter_keys = windows.select(
        _prefilter_key(col("passage.fingerprint")).alias("code")
    ).distinct()
    tokenized = (
        repartition_if_small(docs.select("doc_id", "text"))
        .select(seniority(), split_words(col("text")).alias("words"))
        .withColumn("span", explode(lit(spans)))
    )
    encoded = col("mark")
    fingerprint = shiftright(encoded, 32)
    position = encoded.bitwiseAND(_POSITION_MASK).cast("int")
    context_start = greatest(position - shiftright(col("span") - 1, 1), lit(0))
    return (
        _winnow(tokenized)
        .withColumn("mark", explode(array_prepend("marks", lit(None).cast("long"))))
        .join(
            broadcast(prefilter_keys),
            _prefilter_key(fingerprint) == col("code"),
            "left",
        )
        .filter(
            col("code").isNotNull() | (encoded.isNull() & (col("span") == spans[0]))
        )
        .select(
            "seniority",
            "span",
            size("words").cast("long").alias("n_words"),
            fingerprint.alias("fingerprint"),
            position.alias("position"),
            context_start.alias("context_start"),
            F.slice(
                "words", context_start + 1, position - context_start + window
            ).alias("context"),
        )
    )


def _extend_matches(
    hits: DataFrame, windows: DataFrame, widths: dict[int, list[int]]
) -> DataFrame:
    """Return the matched word `positions` and matching benchmark `items` for each document."""
    start, width = col("start"), col("width")
    widths_by_span = create_map(
        *(lit(part) for entry in widths.items() for part in entry)
    )
    words = F.slice("context", start - col("context_start") + 1, width)
    candidates = (
        hits.withColumn("start", explode(sequence("context_start", "position")))
        .withColumn("width", explode(widths_by_span[col("span")]))
        .filter(start + width <= col("n_words"))
        .select("seniority", start, width, _passage_struct(col("fingerprint"), words))
    )
    matched_positions = transform(
        collect_set(struct(start, width)),
        lambda match: sequence(match["start"], match["start"] + match["width"] - 1),
    )
    benchmark_passages = windows.select("passage", "item_id").distinct()
    return (
        salted_join(candidates, benchmark_passages, "passage", "seniority")
        .groupBy("seniority")
        .agg(
            sort_array(array_distinct(flatten(matched_positions))).alias("positions"),
            sort_array(collect_set("item_id")).alias("items"),
        )
    )


def _merge_word_spans(positions: Column) -> Column:
    """Merge sorted word positions into contiguous spans with inclusive `first` and `last` bounds."""
    starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return arrays_zip(starts.alias("first"), ends.alias("last"))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Find every passage of `window` words that a document shares with a benchmark item.

    `benchmark` has the columns `item_id` and `text`. Items shorter than `window` must match in
    full, and items with no words never match. Items that share an ID count once. Items with a
    null ID contribute matched words but are not listed in `items`.

    Returns one row per input row, including duplicates: `doc_id`, `row_key`, `n_words` (0 for
    null text), `n_hit` (words inside any shared passage), their zero-based `spans`, the sorted
    `items` as strings, and `contaminated` (true if `n_hit` is positive and at least
    `min_percent` percent of `n_words`).
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    windows, metrics = materialize_with_metrics(
        _build_benchmark_windows(benchmark, window),
        shapes=collect_set(array("span", "width")),
    )
    widths = defaultdict(list)
    for span, width in metrics["shapes"] or [(window, window)]:
        widths[span].append(width)

    prefiltered = stored(_prefilter_documents(docs, windows, list(widths), window))
    matches = _extend_matches(
        prefiltered.filter("fingerprint IS NOT NULL"), windows, widths
    )
    n_hit = size("positions").cast("long")
    return (
        prefiltered.filter("fingerprint IS NULL")
        .join(matches, "seniority", "left")
        .withColumns({name: coalesce(name, array()) for name in ("positions", "items")})
        .select(
            "seniority.row_key.doc_id",
            "seniority.row_key",
            "n_words",
            n_hit.alias("n_hit"),
            _merge_word_spans(col("positions")).alias("spans"),
            "items",
            ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
                "contaminated"
            ),
        )
    )
