"""Transform source rows into candidate model rows with business keys and validation results.

Key resolution and version deduplication are left to the caller, so batch loads, streams
and ad-hoc reports share these definitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tiffin.functions.payloads import explode_elements
from tiffin.functions.times import (
    OPEN_END_DATE,
    calendar_parts,
    timestamp,
    truncate_to_seconds,
)
from tiffin.operators.constraints import ValidationRule, not_null_rules
from tiffin.operators.merge import last_per_key
from tiffin.plans.feeds import with_parsed_fields
from tiffin.sources.landing import filter_loadable_documents, explode_payment_lines
from tiffin.warehouse.catalog import FCT_DELIVERIES, FCT_PRODUCT_SALES, ORDER_YEAR_RANGE
from tiffin.warehouse.loader import (
    MALFORMED_PAYLOAD_RULE,
    VALIDATION_COLUMNS,
    validate_rows,
)

PRODUCT_VERSION_ORDER = ("active_from", "read_seq", "line_no")
DELIVERY_FIELDS = (
    "delivery_id",
    "order_id",
    "courier_id",
    "delivery_ts",
    "rate",
    "sum",
    "tip_sum",
)

_ORDER_DATE_RULES = [
    *not_null_rules("order_date"),
    ORDER_YEAR_RANGE.rule("year(order_date)"),
]


def extract_user_versions(user_docs: DataFrame) -> DataFrame:
    """Extract and validate all user versions. Name and login are required."""
    record_expr = "to_json(struct(_id, name, login))"
    return validate_rows(
        filter_loadable_documents(user_docs),
        not_null_rules("name", "login"),
        "read_seq",
        record_expr,
    ).selectExpr(
        "_id AS user_id",
        "name AS user_name",
        "login AS user_login",
        "update_ts",
        "read_seq",
        *VALIDATION_COLUMNS,
    )


def extract_restaurant_versions(restaurant_docs: DataFrame) -> DataFrame:
    """Extract all restaurant versions, each effective from its update time. Name is required."""
    versions = filter_loadable_documents(restaurant_docs).withColumn(
        "active_to", timestamp(OPEN_END_DATE)
    )
    return validate_rows(
        versions, not_null_rules("name"), "read_seq", "to_json(struct(_id, name))"
    ).selectExpr(
        "_id AS restaurant_id",
        "name AS restaurant_name",
        "update_ts AS active_from",
        "active_to",
        "read_seq",
        *VALIDATION_COLUMNS,
    )


def extract_order_timestamps(order_docs: DataFrame) -> DataFrame:
    """Extract distinct order timestamps, truncated to seconds, with their calendar fields."""
    record_expr = "to_json(struct(_id, order_date))"
    return (
        validate_rows(
            filter_loadable_documents(order_docs),
            _ORDER_DATE_RULES,
            "read_seq",
            record_expr,
        )
        .withColumn("ts", truncate_to_seconds(col("order_date")))
        .select("ts", *VALIDATION_COLUMNS)
        .distinct()
        .select("ts", *calendar_parts(col("ts")), *VALIDATION_COLUMNS)
    )


def extract_product_versions(order_docs: DataFrame) -> DataFrame:
    """Extract each product's latest version per restaurant from order items, not from menus.

    Earlier versions at the same restaurant would be superseded anyway, so they are dropped here.
    """
    items = explode_elements(
        filter_loadable_documents(order_docs), "order_items", keep_null_lists=True
    )
    rules = [
        ValidationRule("order_items is not a list", "line_no = 0"),
        *not_null_rules("restaurant.id", "element.id", "element.name", "element.price"),
    ]
    versions = (
        validate_rows(
            items,
            rules,
            "read_seq",
            "to_json(struct(_id, restaurant, element AS item))",
        )
        .withColumn("active_to", timestamp(OPEN_END_DATE))
        .selectExpr(
            "element.id AS product_id",
            "restaurant.id AS restaurant_id",
            "element.name AS product_name",
            "element.price AS product_price",
            "update_ts AS active_from",
            "active_to",
            "read_seq",
            "line_no",
            *VALIDATION_COLUMNS,
        )
    )
    return last_per_key(
        versions,
        ["product_id", "restaurant_id", *VALIDATION_COLUMNS],
        PRODUCT_VERSION_ORDER,
    )


def extract_order_versions(
    order_docs: DataFrame, order_time: str = "order_date"
) -> DataFrame:
    """Extract and validate all order versions, deriving `order_ts` from the `order_time` column."""
    rules = [
        *not_null_rules("final_status", "restaurant.id", "order_user.id"),
        *_ORDER_DATE_RULES,
    ]
    record_expr = (
        "to_json(struct(_id, order_date, final_status, restaurant, order_user))"
    )
    return (
        validate_rows(
            filter_loadable_documents(order_docs), rules, "read_seq", record_expr
        )
        .withColumn("order_ts", truncate_to_seconds(col(order_time)))
        .selectExpr(
            "_id AS order_key",
            "final_status AS order_status",
            "restaurant.id AS restaurant_id",
            "order_user.id AS user_id",
            "order_ts",
            "update_ts",
            "read_seq",
            *VALIDATION_COLUMNS,
        )
    )


def extract_sales_lines(outbox: DataFrame) -> DataFrame:
    """Extract all payment lines. An invalid line is rejected without affecting the other lines."""
    measure_columns = ("count", "price", "total_sum", "bonus_payment", "bonus_grant")
    lines = explode_payment_lines(outbox, keep_null_lists=True).withColumnsRenamed(
        {"id": "event_id", "quantity": "count", "product_cost": "total_sum"}
    )
    rules = [
        ValidationRule(
            "the payload has no readable list of product_payments", "line_no = 0"
        ),
        *FCT_PRODUCT_SALES.rules("order_id", "product_id", *measure_columns),
    ]
    record_expr = (
        "if(line_no = 0, event_value, to_json(struct(order_id, element AS line)))"
    )
    return validate_rows(lines, rules, "event_id", record_expr).selectExpr(
        "event_id",
        "line_no",
        "order_id AS order_key",
        "product_id",
        *measure_columns,
        "event_ts",
        *VALIDATION_COLUMNS,
    )


def extract_courier_versions(courier_feed: DataFrame) -> DataFrame:
    """Extract and validate all courier versions in the feed. ID and name are required."""
    rules = [
        MALFORMED_PAYLOAD_RULE,
        *not_null_rules("_id", "name"),
        ValidationRule("_id is empty", "_id = ''"),
    ]
    return validate_rows(
        with_parsed_fields(courier_feed, "_id", "name"), rules, "read_seq", "item"
    ).selectExpr(
        "_id AS courier_id", "name AS courier_name", "read_seq", *VALIDATION_COLUMNS
    )


def extract_delivery_versions(delivery_feed: DataFrame) -> DataFrame:
    """Extract all delivery versions. A missing tip fails validation instead of defaulting to 0."""
    rules = [MALFORMED_PAYLOAD_RULE, *FCT_DELIVERIES.rules(*DELIVERY_FIELDS)]
    return (
        validate_rows(
            with_parsed_fields(delivery_feed, *DELIVERY_FIELDS),
            rules,
            "read_seq",
            "item",
        )
        .select(*DELIVERY_FIELDS, "read_seq", *VALIDATION_COLUMNS)
        .withColumnRenamed("order_id", "order_key")
    )


def extract_courier_assignments(delivery_feed: DataFrame) -> DataFrame:
    """Extract order-to-courier assignments from deliveries, even if other fields are invalid."""
    return (
        with_parsed_fields(delivery_feed, "delivery_id", "order_id", "courier_id")
        .filter("delivery_id IS NOT NULL AND order_id IS NOT NULL")
        .selectExpr(
            "order_id AS order_key",
            "courier_id",
            "delivery_id",
            "read_seq AS delivery_read_seq",
        )
    )
