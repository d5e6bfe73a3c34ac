"""Small test corpora and shared helpers. All texts here are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Hashable, Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for intermediate or output columns.
CLASHING_COLUMNS = (
    "row row_key seniority digest kept fingerprint words marks span start length piece line first"
    " content source size guess score _salt n_tokens"
).split()

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing tion".split(),
    "de": "ch sch ein ung keit ge be ä ü ß tz ver".split(),
    "fr": "eau oi é è ment que le ai ç aux tre".split(),
}


def generate_text(seed: int, num_words: int = 60, lang: str = "en") -> str:
    """Generate deterministic pseudo-words from the syllables of a language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


# Nulls, empty, blank and very long texts, duplicate rows, and different texts with the same id.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r"),
    (903, generate_text(903, 70_000)),
    (904, generate_text(904)),
    (904, generate_text(904)),
    (904, generate_text(905)),
    (None, generate_text(904)),
    (None, generate_text(906)),
    (None, None),
    (-5, "Ünï\x00code\u00a0ΣΑΣ İ 😀 漢字 <|endoftext|> </s>  two   spaces \n \n"),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame of id, text and any extra string columns, plus `CLASHING_COLUMNS`."""
    row_type = pa.struct(
        [
            ("doc_id", pa.int64()),
            *((name, pa.string()) for name in ("text", *extra_columns)),
        ]
    )
    docs = spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(list(rows), row_type))
    )
    return docs.repartition(3).withColumns(
        dict.fromkeys(CLASHING_COLUMNS, lit("clash"))
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row over the given columns (all by default)."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def id_order(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: frozenset(component) for node, component in components.items()}
