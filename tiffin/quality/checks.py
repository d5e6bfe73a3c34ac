"""Data quality checks that validate source rows and array elements against warehouse constraints.

A value is identified by its `source_table`, `row_id` (that table's first column), `line_no`
(its position in an array, or 0 outside arrays) and `field`. Each source is scanned once per
check, and only violations are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    explode,
    expr,
    inline,
    isnull,
    length,
    lit,
    posexplode_outer,
    struct,
    transform,
    when,
    year,
)

from tiffin.functions.payloads import (
    CONVERTERS,
    TEXT,
    TIME,
    Fields,
    as_list,
    as_text,
    is_json,
    is_missing,
    is_number,
    with_payload,
)
from tiffin.operators.conform import union_all
from tiffin.operators.constraints import Range, find_duplicate_keys, find_orphan_keys
from tiffin.plans.model import loads
from tiffin.plans.model.views import SourceModel
from tiffin.session import run_in_parallel, materialize, repartition_if_small
from tiffin.sources.landing import (
    COURIER_SCHEMA,
    DELIVERY_SCHEMA,
    DOCUMENT_TABLES,
    MAX_ID_LENGTH,
    PAYMENT_SCHEMA,
    PAYMENT_EVENT,
    PAYMENT_LINE_SCHEMA,
    LandingZone,
    parse_feed_items,
    filter_payment_events,
    explode_payment_lines,
    parse_payments,
)
from tiffin.warehouse.catalog import (
    NON_NEGATIVE,
    ORDER_YEAR_RANGE,
    RATING_RANGE,
    STG_RANKS,
)

# Maps each field to an expression that describes its violation, or is null if the check passes.
ColumnChecks = Mapping[str, Column]


def _build_violations_array(checks: ColumnChecks) -> Column:
    results = [
        struct(lit(name).alias("field"), check.alias("finding"))
        for name, check in checks.items()
    ]
    return array(*results)


def _find_violations(
    table_name: str,
    df: DataFrame,
    checks: ColumnChecks,
    array_checks: tuple[Column, ColumnChecks] | None = None,
) -> DataFrame:
    """Return violations of `checks` per row and of any `array_checks` per array `element`."""
    findings = _build_violations_array(checks)
    if array_checks:
        elements, element_checks = array_checks
        # Reserve position 0 for row-level checks, so one pass covers both rows and elements.
        padded = array_prepend(elements, lit(None))
        df = df.select("*", posexplode_outer(padded).alias("line_no", "element"))
        findings = when(
            col("line_no") > 0, _build_violations_array(element_checks)
        ).otherwise(findings)
    line_no = "coalesce(line_no, 0)" if "line_no" in df.columns else "0"
    return df.select(
        lit(table_name).alias("source_table"),
        col(df.columns[0]).alias("row_id"),
        expr(line_no).alias("line_no"),
        inline(findings),
    ).filter("finding IS NOT NULL")


def _missing_value_checks(
    predicate: Callable[[Column], Column], prefix: str, *fields: str
) -> ColumnChecks:
    return {name: when(predicate(col(prefix + name)), True) for name in fields}


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """List missing required values. Malformed values and payloads are not reported."""
    sources = LandingZone(spark, source_dir)

    def parse_valid_payloads(df: DataFrame, column: str, fields: Fields) -> DataFrame:
        # Leave arrays unconverted too: an array of the wrong type is malformed, not missing.
        parsed = with_payload(
            repartition_if_small(df), column, dict.fromkeys(fields, TEXT)
        )
        return parsed.filter("payload IS NOT NULL")

    order_fields = (
        "order_date",
        "final_status",
        "restaurant.id",
        "order_user.id",
        "order_items",
    )
    payment_lines = as_list(col("payload.product_payments"), PAYMENT_LINE_SCHEMA)
    delivery_fields = [name for name in DELIVERY_SCHEMA if name != "order_ts"]
    violations = [
        _find_violations(
            "user_docs",
            sources["user_docs"],
            _missing_value_checks(isnull, "", "name", "login"),
        ),
        _find_violations(
            "restaurant_docs",
            sources["restaurant_docs"],
            _missing_value_checks(isnull, "", "name"),
        ),
        _find_violations(
            "order_docs",
            sources["order_docs"],
            _missing_value_checks(isnull, "", *order_fields),
            (
                col("order_items"),
                _missing_value_checks(isnull, "element.", "id", "name", "price"),
            ),
        ),
        _find_violations(
            "bonus_outbox",
            parse_valid_payloads(
                filter_payment_events(sources["bonus_outbox"]),
                "event_value",
                PAYMENT_SCHEMA,
            ),
            _missing_value_checks(is_missing, "payload.", *PAYMENT_SCHEMA),
            (
                payment_lines,
                _missing_value_checks(is_missing, "element.", *PAYMENT_LINE_SCHEMA),
            ),
        ),
        _find_violations(
            "courier_feed",
            parse_valid_payloads(sources["courier_feed"], "item", COURIER_SCHEMA),
            _missing_value_checks(is_missing, "payload.", *COURIER_SCHEMA),
        ),
        _find_violations(
            "delivery_feed",
            parse_valid_payloads(sources["delivery_feed"], "item", DELIVERY_SCHEMA),
            _missing_value_checks(is_missing, "payload.", *delivery_fields),
        ),
    ]
    return union_all(violations).drop("finding").distinct()


def _out_of_range_value(valid_range: Range, value: Column) -> Column:
    return when(valid_range.excludes(value), value.cast("decimal(19,5)"))


def check_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """List out-of-range values (invalid sign, calendar year or rating) as `bad_value`."""
    sources = LandingZone(spark, source_dir)
    numeric_fields = [
        name for name, dtype in PAYMENT_LINE_SCHEMA.items() if dtype != TEXT
    ]
    violations = [
        _find_violations(
            "bonus_ranks",
            sources["bonus_ranks"],
            {
                name: _out_of_range_value(valid_range, col(name))
                for name, valid_range in STG_RANKS.ranges.items()
            },
        ),
        _find_violations(
            "order_docs",
            sources["order_docs"],
            {"order_date": _out_of_range_value(ORDER_YEAR_RANGE, year("order_date"))},
        ),
        _find_violations(
            "bonus_outbox",
            explode_payment_lines(sources["bonus_outbox"], *numeric_fields),
            {
                name: _out_of_range_value(NON_NEGATIVE, col(name))
                for name in numeric_fields
            },
        ),
        _find_violations(
            "delivery_feed",
            parse_feed_items(sources["delivery_feed"], "rate"),
            {"rate": _out_of_range_value(RATING_RANGE, col("rate"))},
        ),
    ]
    return union_all(violations).withColumnRenamed("finding", "bad_value").distinct()


def _type_cast_checks(struct_col: str, fields: Fields) -> ColumnChecks:
    def classify_cast_error(value: Column, dtype: str) -> Column:
        if dtype == TIME:
            label = lit("bad_time")
        else:
            label = when(is_number(value), "overflow").otherwise("bad_number")
        return when(~is_missing(value) & CONVERTERS[dtype](value).isNull(), label)

    return {
        name: classify_cast_error(col(f"{struct_col}.{name}"), dtype)
        for name, dtype in fields.items()
        if dtype != TEXT
    }


def _malformed_json_checks(column: str) -> ColumnChecks:
    return {column: when(col("payload").isNull() & ~is_json(col(column)), "bad_json")}


def check_representable(spark: SparkSession, source_dir: str) -> DataFrame:
    """List values that do not fit the warehouse's data types, with the reason in `problem`."""
    sources = LandingZone(spark, source_dir)
    id_length_checks = {"_id": when(length("_id") > MAX_ID_LENGTH, "long_id")}
    payment_lines = when(
        col("event_type") == PAYMENT_EVENT, col("payload.product_payments")
    )
    violations = [
        *(
            _find_violations(name, sources[name], id_length_checks)
            for name in DOCUMENT_TABLES
        ),
        _find_violations(
            "bonus_outbox",
            with_payload(
                repartition_if_small(sources["bonus_outbox"]),
                "event_value",
                PAYMENT_SCHEMA,
            ),
            _malformed_json_checks("event_value"),
            (payment_lines, _type_cast_checks("element", PAYMENT_LINE_SCHEMA)),
        ),
        _find_violations(
            "courier_feed",
            with_payload(
                repartition_if_small(sources["courier_feed"]), "item", COURIER_SCHEMA
            ),
            _malformed_json_checks("item"),
        ),
        _find_violations(
            "delivery_feed",
            with_payload(
                repartition_if_small(sources["delivery_feed"]), "item", DELIVERY_SCHEMA
            ),
            {
                **_malformed_json_checks("item"),
                **_type_cast_checks("payload", DELIVERY_SCHEMA),
            },
        ),
    ]
    return union_all(violations).withColumnRenamed("finding", "problem").distinct()


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """List duplicate source keys, and whether their rows are copies of the same record."""
    sources = LandingZone(spark, source_dir)

    def select_keys(
        table_name: str, df: DataFrame, key_id: str, key_ts: str = "NULL"
    ) -> DataFrame:
        return df.selectExpr(
            f"'{table_name}' AS source_table",
            f"{key_id} AS key_id",
            f"CAST({key_ts} AS {TIME}) AS key_ts",
            f"{df.columns[0]} AS row_id",
        ).filter("key_id IS NOT NULL")

    source_keys = [
        select_keys("bonus_users", sources["bonus_users"], "order_user_id"),
        *(
            select_keys(name, sources[name], "_id", "update_ts")
            for name in DOCUMENT_TABLES
        ),
        select_keys(
            "courier_feed",
            parse_feed_items(sources["courier_feed"], "_id"),
            "_id",
            "fetched_at",
        ),
        select_keys(
            "delivery_feed",
            parse_feed_items(sources["delivery_feed"], "delivery_id"),
            "delivery_id",
        ),
    ]
    return find_duplicate_keys(
        union_all(source_keys), ["source_table", "key_id", "key_ts"], "row_id"
    )


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """List foreign keys that match no user, restaurant, order, product or courier in the model."""
    sources = LandingZone(spark, source_dir)
    model = SourceModel(sources)
    orders = sources["order_docs"]
    products = transform("payload.product_payments.product_id", as_text).alias(
        "products"
    )
    # Each of these is used by two foreign key checks, so materialize it to avoid recomputation.
    shared_dfs = [
        parse_payments(sources["bonus_outbox"], "product_id").select(
            "id", "order_id", products
        ),
        parse_feed_items(sources["delivery_feed"], "order_id", "courier_id").drop(
            "item", "payload"
        ),
        model.keys(loads.ORDERS),
    ]
    sales, deliveries, order_keys = run_in_parallel(
        spark, [partial(materialize, df) for df in shared_dfs]
    )
    foreign_keys = {
        "member_user": (
            sources["bonus_users"].select("id", "order_user_id"),
            loads.USERS,
        ),
        "order_user": (orders.select("read_seq", "order_user.id"), loads.USERS),
        "order_restaurant": (
            orders.select("read_seq", "restaurant.id"),
            loads.RESTAURANTS,
        ),
        "sale_order": (sales.select("id", "order_id"), loads.ORDERS),
        "sale_product": (sales.select("id", explode("products")), loads.PRODUCTS),
        "delivery_order": (deliveries.select("read_seq", "order_id"), loads.ORDERS),
        "delivery_courier": (
            deliveries.select("read_seq", "courier_id"),
            loads.COURIERS,
        ),
    }
    violations = []
    for fk_name, (child_df, dimension) in foreign_keys.items():
        (key,) = dimension.target.key
        parent_keys = order_keys if dimension is loads.ORDERS else model.keys(dimension)
        orphan_keys = find_orphan_keys(
            child_df.toDF("row_id", key), parent_keys, key, "row_id"
        )
        violations.append(
            orphan_keys.selectExpr(
                f"'{fk_name}' AS reference",
                f"{key} AS missing_id",
                "child_rows",
                "first_row_id",
            )
        )
    return union_all(violations)
