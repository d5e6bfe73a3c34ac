"""Extraction from a relational source: a database table over JDBC, or a stored table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tiffin.operators.batches import Cursor, IdWatermark, filter_after_cursor
from tiffin.operators.conform import conform


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table, read with at most `connections` concurrent connections.

    `properties` holds additional JDBC options, such as `user` and `password`.
    """

    url: str = field(repr=False)
    name: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(self, spark: SparkSession, **options: object) -> DataFrame:
        """Return the table as a lazy DataFrame with predicate pushdown and column pruning."""
        settings = {
            "fetchsize": 10_000,
            **self.properties,
            "url": self.url,
            "dbtable": self.name,
        }
        return spark.read.format("jdbc").options(**settings, **options).load()

    def unread_rows(
        self, spark: SparkSession, watermark: IdWatermark, cursor: Cursor
    ) -> DataFrame:
        """Read the rows after the cursor, partitioned by id range across the connections."""
        new_rows = filter_after_cursor(self.read(spark), [watermark], cursor)
        min_id, max_id = new_rows.agg(
            F.min(watermark.column), F.max(watermark.column)
        ).first()
        if min_id is None:
            return new_rows.limit(0)
        partitioned_df = self.read(
            spark,
            partitionColumn=watermark.column,
            lowerBound=min_id,
            upperBound=max_id,
            numPartitions=self.connections,
        )
        # JDBC bounds only partition the read. The filter ensures a retried task sees the same ids.
        return partitioned_df.filter(col(watermark.column).between(min_id, max_id))


def extract_rows(
    spark: SparkSession,
    source: DatabaseTable | DataFrame,
    columns: Mapping[str, str],
    cursor: Cursor,
    id_column: str = "id",
) -> DataFrame:
    """Return all rows strictly after the cursor, conformed to the declared columns and types."""
    watermark = IdWatermark(id_column)
    if isinstance(source, DatabaseTable):
        return conform(source.unread_rows(spark, watermark, cursor), columns)
    return conform(filter_after_cursor(source, [watermark], cursor), columns)
