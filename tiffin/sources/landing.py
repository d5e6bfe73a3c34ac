"""The landing zone: raw source rows, stored as one Parquet table per source.

Document and feed tables record arrival order in `read_seq`. A row may be ingested more than
once; rows with the same `read_seq` are duplicates.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tiffin.functions.payloads import (
    BIG_ID,
    INTEGER,
    MONEY,
    TEXT,
    TIME,
    explode_elements,
    with_payload,
    with_typed_columns,
)
from tiffin.functions.times import timestamp
from tiffin.operators.batches import (
    INITIAL_TIME_WATERMARK,
    IdWatermark,
    TimestampWatermark,
)
from tiffin.session import configure_session, repartition_if_small

Sources = Mapping[str, DataFrame]

SCHEMAS = {
    "bonus_ranks": (
        "id bigint, name string, bonus_percent decimal(19,5), min_payment_threshold decimal(19,5)"
    ),
    "bonus_users": "id bigint, order_user_id string",
    "bonus_outbox": "id bigint, event_ts timestamp_ntz, event_type string, event_value string",
    "user_docs": "read_seq bigint, _id string, name string, login string, update_ts timestamp_ntz",
    "restaurant_docs": "read_seq bigint, _id string, name string, update_ts timestamp_ntz",
    "order_docs": (
        "read_seq bigint, _id string, order_date timestamp_ntz, update_ts timestamp_ntz, "
        "final_status string, restaurant struct<id: string>, order_user struct<id: string>, "
        "order_items array<struct<id: string, name: string, price: decimal(14,2)>>, note string"
    ),
    "courier_feed": "read_seq bigint, fetched_at timestamp_ntz, item string",
    "delivery_feed": "read_seq bigint, fetched_at timestamp_ntz, item string",
    "load_cursors": "id bigint, workflow_key string, workflow_settings string",
}

LOYALTY_TABLES = ("bonus_ranks", "bonus_users", "bonus_outbox")
DOCUMENT_TABLES = ("user_docs", "restaurant_docs", "order_docs")
FEED_TABLES = ("courier_feed", "delivery_feed")

# Optional document table column: the full version as canonical JSON, undeclared fields included.
WHOLE_DOCUMENT = "whole_document"

# Maps order columns to their field names in the document store, where they differ.
SOURCE_FIELD_NAMES = {"order_date": "date", "order_user": "user"}

# Watermarks that incremental loads use to find new rows in document and feed tables.
DOCUMENT_WATERMARKS = (
    TimestampWatermark("update_ts"),
    IdWatermark("read_seq", start=None),
)
FEED_WATERMARKS = (
    TimestampWatermark("fetched_at", start=None),
    IdWatermark("read_seq", start=None),
)

MAX_ID_LENGTH = 255
PAYMENT_EVENT = "bonus_transaction"
BALANCE_EVENT = "balance_changed"

# Lookback window for each delivery fetch, to capture late-arriving and restated records.
LOOKBACK_DAYS = 7

# JSON payload schemas for payments and their line items, balances, couriers and deliveries.
PAYMENT_LINE_SCHEMA = {
    "product_id": TEXT,
    "quantity": INTEGER,
    "price": MONEY,
    "product_cost": MONEY,
    "bonus_payment": MONEY,
    "bonus_grant": MONEY,
}
PAYMENT_SCHEMA = {"order_id": TEXT, "product_payments": PAYMENT_LINE_SCHEMA}
BALANCE_SCHEMA = {"member_id": BIG_ID, "balance": MONEY}
COURIER_SCHEMA = {"_id": TEXT, "name": TEXT}
DELIVERY_SCHEMA = {
    "delivery_id": TEXT,
    "order_id": TEXT,
    "courier_id": TEXT,
    "order_ts": TIME,
    "delivery_ts": TIME,
    "rate": INTEGER,
    "sum": MONEY,
    "tip_sum": MONEY,
}


def declared_columns(name: str) -> dict[str, str]:
    """Return a source table's column names mapped to their types."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return {field.name: field.dataType.simpleString() for field in schema}


class LandingZone(Sources):
    """Maps each source name to `<folder>/<name>.parquet`, read with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self.folder = folder

    def path(self, name: str) -> str:
        """Return the path of a source table."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        optional_ddl = f", {WHOLE_DOCUMENT} string" if name in DOCUMENT_TABLES else ""
        return self.spark.read.schema(SCHEMAS[name] + optional_ddl).parquet(
            self.path(name)
        )

    def __contains__(self, name: object) -> bool:
        return name in SCHEMAS

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


def filter_sources(sources: Sources, **conditions: Column) -> Sources:
    """Filter each named source by its condition and pass the others through unchanged."""
    filtered = {
        name: sources[name].filter(condition) for name, condition in conditions.items()
    }
    return ChainMap(filtered, sources)


def filter_since_launch(documents: DataFrame) -> DataFrame:
    """Return document versions updated after the warehouse's initial watermark."""
    return documents.filter(col("update_ts") > timestamp(INITIAL_TIME_WATERMARK))


def filter_loadable_documents(documents: DataFrame) -> DataFrame:
    """Return versions that staging accepts: past the initial watermark, with a valid id length."""
    return filter_since_launch(documents).filter(f"length(_id) <= {MAX_ID_LENGTH}")


def filter_payment_events(outbox: DataFrame) -> DataFrame:
    """Return the order payment events from the outbox."""
    return outbox.filter(f"event_type = '{PAYMENT_EVENT}'")


def parse_payments(outbox: DataFrame, *line_fields: str) -> DataFrame:
    """Parse payment events into `order_id` and a `payload` with the given line item fields."""
    line_schema = {name: PAYMENT_LINE_SCHEMA[name] for name in line_fields}
    schema = {
        "order_id": TEXT,
        **({"product_payments": line_schema} if line_schema else {}),
    }
    events = with_payload(
        repartition_if_small(filter_payment_events(outbox)), "event_value", schema
    )
    return with_typed_columns(events, "payload", PAYMENT_SCHEMA, "order_id")


def explode_payment_lines(
    outbox: DataFrame, *fields: str, keep_null_lists: bool = False
) -> DataFrame:
    """Return one row per payment line item, with `line_no` and the given fields (default: all)."""
    fields = fields or tuple(PAYMENT_LINE_SCHEMA)
    line_items = explode_elements(
        parse_payments(outbox, *fields),
        "payload.product_payments",
        keep_null_lists=keep_null_lists,
    )
    return with_typed_columns(line_items, "element", PAYMENT_LINE_SCHEMA, *fields)


def parse_balance_events(outbox: DataFrame) -> DataFrame:
    """Parse balance change events into `member_id` and the new `balance`."""
    events = repartition_if_small(outbox.filter(f"event_type = '{BALANCE_EVENT}'"))
    return with_typed_columns(
        with_payload(events, "event_value", BALANCE_SCHEMA), "payload", BALANCE_SCHEMA
    )


def parse_feed_items(feed: DataFrame, *fields: str) -> DataFrame:
    """Parse courier or delivery items into a `payload` and typed columns for the given fields."""
    schema = {name: (COURIER_SCHEMA | DELIVERY_SCHEMA)[name] for name in fields}
    return with_typed_columns(
        with_payload(repartition_if_small(feed), "item", schema), "payload", schema
    )
