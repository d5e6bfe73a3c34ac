"""Compression-based language identification.

Each language has a zstandard raw-content dictionary of its common words. A text compresses best
with the dictionary of its own language, and the margin over the runner-up is the confidence score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, create_map, lit, pmod, xxhash64

from tiffin.llm.frames import sanitize_text

UNDETERMINED = "und"

# Together with the dictionary size, this bounds the size of the model sent to every task.
MAX_LANGUAGES = 500

_LEVEL = 7

# Compress in blocks so that a long text does not act as its own dictionary.
_BLOCK_BYTES = 4096

# Zstandard stores a block uncompressed unless it shrinks enough, so unpadded short texts would tie.
_PADDING = bytes(32)

_ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_NON_LETTERS_TO_SPACES = bytes.maketrans(
    _ASCII_NON_LETTERS, b" " * len(_ASCII_NON_LETTERS)
)

_PREDICTION_TYPE = pa.struct(
    [("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]
)


def _distinct_words(text: str) -> list[bytes]:
    """Return the distinct lowercased words of a text, as repetition carries no language signal."""
    return list(
        dict.fromkeys(text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split())
    )


def train_dictionaries(
    labelled_docs: DataFrame, sample_docs: int = 2000, dictionary_bytes: int = 1 << 16
) -> dict[str, bytes]:
    """Train one dictionary per `lang`, each on at most `sample_docs` distinct full texts.

    Sampling is hash-based, so the result does not depend on row order. Rows without a language
    or without words contribute nothing. Languages are returned in descending order of frequency.
    """
    labelled_docs = labelled_docs.filter(
        col("lang").isNotNull() & col("text").isNotNull()
    )
    doc_counts = dict(labelled_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    if not doc_counts:
        return {}

    def build_dictionary(sample: pa.Table) -> pa.Table:
        texts = sample.sort_by([("draw", "ascending"), ("text", "ascending")])["text"]
        word_counts = Counter()
        for text in texts[:sample_docs]:
            word_counts.update(_distinct_words(text.as_py()))
        # Put the most frequent words last, where back-references to them are cheapest.
        content = b" ".join(word for word, _ in reversed(word_counts.most_common()))
        return pa.table(
            {"lang": sample["lang"][:1], "content": [content[-dictionary_bytes:]]}
        )

    strides = {lang: max(1, count // sample_docs) for lang, count in doc_counts.items()}
    stride = create_map(*(lit(part) for entry in strides.items() for part in entry))[
        col("lang")
    ]
    dictionaries = dict(
        labelled_docs.select(
            "lang",
            sanitize_text("text").alias("text"),
            xxhash64("doc_id", "text").alias("draw"),
        )
        .filter(pmod("draw", stride) == 0)
        .groupBy("lang", "text")
        .agg(F.min("draw").alias("draw"))
        .groupBy("lang")
        .applyInArrow(build_dictionary, "lang STRING, content BINARY")
        .collect()
    )
    by_frequency = sorted(dictionaries, key=lambda lang: (-doc_counts[lang], lang))
    return {
        lang: bytes(dictionaries[lang]) for lang in by_frequency if dictionaries[lang]
    }


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content.center(len(content) + 16), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=_LEVEL)
    return zstandard.ZstdCompressor(
        level=_LEVEL, dict_data=dictionary, write_content_size=False
    )


def detect_language(
    text: str, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> Column:
    """Return a struct of `lang`, `score` and `rejected` for the full text in column `text`.

    `lang` is the language with the smallest compressed size, with ties going to the first listed.
    `score`, from 0 to 1, is the fraction of bytes saved over the runner-up, or over using no
    dictionary if there is only one language. Predictions scoring below `min_margin` are rejected.
    If the text is null or has no letters, or `dictionaries` is empty, the prediction is `und`
    with a score of 0 and is rejected.
    """
    languages = list(dictionaries)
    contents = list(dictionaries.values())
    if len(contents) == 1:
        contents.append(b"")

    def predict(
        text: str, compressors: list[zstandard.ZstdCompressor]
    ) -> tuple[str, float, bool]:
        if not languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        words = b" ".join([b"", *_distinct_words(text), b""])
        blocks = [
            words[start : start + _BLOCK_BYTES] + _PADDING
            for start in range(0, len(words), _BLOCK_BYTES)
        ]
        sizes = [
            sum(len(compressor.compress(block)) for block in blocks)
            for compressor in compressors
        ]
        best_index = min(range(len(languages)), key=sizes.__getitem__)
        margin = max(0.0, 1 - sizes.pop(best_index) / min(sizes))
        return languages[best_index], margin, margin < min_margin

    @arrow_udf("lang STRING, score DOUBLE, rejected BOOLEAN")
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [_make_compressor(content) for content in contents]
        for texts in batches:
            yield pa.array(
                [predict(text.as_py(), compressors) for text in texts], _PREDICTION_TYPE
            )

    return predict_batches(sanitize_text(text))
