"""Parse a batch of feed items once for all the loads that read it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tiffin.sources.landing import parse_feed_items

_PARSED_FLAG_COLUMN = "_parsed"


def preparse_feed(feed: DataFrame, *field_names: str) -> DataFrame:
    """Parse the given fields and replace the large payload with a flag to reduce storage size."""
    is_parseable = when(col("payload").isNotNull(), True)
    return (
        parse_feed_items(feed, *field_names)
        .withColumn(_PARSED_FLAG_COLUMN, is_parseable)
        .drop("payload")
    )


def with_parsed_fields(feed: DataFrame, *field_names: str) -> DataFrame:
    """Return the feed with the given fields and a `payload` that is null for unparseable items.

    Output of `preparse_feed` is not parsed again, so it must already contain those fields.
    """
    if _PARSED_FLAG_COLUMN in feed.columns:
        return feed.withColumnRenamed(_PARSED_FLAG_COLUMN, "payload")
    return parse_feed_items(feed, *field_names)
