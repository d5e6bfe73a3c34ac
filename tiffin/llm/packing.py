"""Pack documents into training sequences, splitting only those that exceed the sequence capacity.

Spark tokenizes the texts and builds a histogram of piece lengths. The packing plan is computed
from that histogram alone, and each piece is then assigned to a slot in the plan by its rank.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    sort_array,
    struct,
    xxhash64,
)

from tiffin.llm.configurations import Configuration, plan_sequences
from tiffin.llm.frames import sanitize_text, stored
from tiffin.llm.tokenizing import ID_BYTES, Vocabulary, pack_ids
from tiffin.operators.keys import number_rows
from tiffin.session import repartition_if_small

_PIECE_TYPE = pa.struct(
    [
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
    ]
)
_RUN_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)

# Maximum number of documents whose pieces a task emits in one output batch.
_DOCS_PER_BATCH = 512


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize full texts, append `end_id` to each, and split those longer than `capacity`.

    Only a document's first piece can be shorter than `capacity`. A null or empty text yields just
    the end token, and duplicate rows yield duplicate pieces. Returns `doc_id`, `piece`
    (zero-based), `start` (token offset in the document), `length` and `ids` (little-endian uint32).
    """
    end_token = pack_ids([end_id])

    def split_ids(ids: bytes) -> list[tuple]:
        end_offsets = range(len(ids) // ID_BYTES, 0, -capacity)[::-1]
        return [
            (piece, start, end - start, ids[start * ID_BYTES : end * ID_BYTES])
            for piece, (start, end) in enumerate(zip([0, *end_offsets], end_offsets))
        ]

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or vocabulary.encoder()
            for offset in range(0, len(batch), _DOCS_PER_BATCH):
                chunk = batch.slice(offset, _DOCS_PER_BATCH)
                doc_pieces = [
                    split_ids(encode(text.as_py()) + end_token)
                    for text in chunk["text"]
                ]
                piece_lists = pa.array(doc_pieces, pa.list_(_PIECE_TYPE))
                doc_ids = chunk["doc_id"].take(piece_lists.value_parent_indices())
                pieces = pa.RecordBatch.from_struct_array(piece_lists.values)
                yield pieces.add_column(0, "doc_id", doc_ids)

    texts = repartition_if_small(docs.select("doc_id", "text")).withColumn(
        "text", sanitize_text("text")
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        tokenize_and_split,
        f"doc_id {id_type}, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )


def _build_rank_ranges(plan: Mapping[Configuration, int]) -> pa.Table:
    """Return the range of piece ranks assigned to each length in each configuration."""
    slots, first_sequence = [], 0
    for configuration, count in sorted(plan.items()):
        offset = 0
        for length, copies in configuration:
            slots.append((length, first_sequence, offset, copies, count))
            offset += length * copies
        first_sequence += count

    rank_ranges, rank = [], 0
    for length, first_sequence, offset, copies, count in sorted(slots):
        rank_ranges.append(
            (length, rank, rank + copies * count, copies, first_sequence, offset)
        )
        rank += copies * count
    struct_type = pa.struct([(name, pa.int64()) for name in _RUN_COLUMNS])
    return pa.Table.from_struct_array(pa.array(rank_ranges, struct_type))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack pieces into sequences, assigning each a `sequence_id` and a contiguous `offset`.

    `pieces` must have a `length` from 1 to `capacity`. Other columns are passed through, but any
    named like the new ones are overwritten. Pieces of equal length are ordered by a hash of their
    columns, which shuffles the corpus deterministically. Duplicate rows each get their own slot.
    """
    rows = stored(
        pieces.select("length", xxhash64("*").alias("draw"), struct("*").alias("row"))
    )
    # There are at most `capacity` valid lengths, which also bounds the size of the plan.
    histogram = dict(rows.groupBy("length").count().take(capacity + 1))
    rank_ranges = pieces.sparkSession.createDataFrame(
        _build_rank_ranges(plan_sequences(histogram, capacity))
    )
    packed_row = (
        col("row")
        .withField(
            "sequence_id", expr("first_sequence + (rank - first_rank) div copies")
        )
        .withField(
            "offset", expr("first_offset + (rank - first_rank) % copies * length")
        )
    )
    return (
        number_rows(rows, ["length", "draw"], "rank", start=0)
        .join(broadcast(rank_ranges), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its token `ids` and its pieces' `doc_ids` and `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
