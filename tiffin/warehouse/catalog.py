"""Specs for the warehouse's 19 tables: staging (`stg`), dimensional model (`dds`), marts (`cdm`).

Tables that receive versioned rows also store the ordering columns of the current version
(`update_ts`, `read_seq`, `line_no`), so a late or retried row cannot overwrite a version
that takes precedence.
"""

from __future__ import annotations

from tiffin.functions.payloads import MONEY, TIME
from tiffin.operators.constraints import Range
from tiffin.sources.landing import MAX_ID_LENGTH
from tiffin.warehouse.tables import TableSpec, id_range

NON_NEGATIVE = Range(0)
ORDER_YEAR_RANGE = Range(2022, 2499)
MONTH_RANGE = Range(1, 12)
RATING_RANGE = Range(1, 5)


def _envelope_table_spec(
    name: str, partition_ts_col: str | None = None, **max_lengths: int
) -> TableSpec:
    """Build the spec of a staging table that stores the latest raw JSON per source object."""
    return TableSpec(
        "stg",
        name,
        {
            "object_id": "string",
            "object_value": "string",
            "update_ts": TIME,
            "read_seq": "bigint",
        },
        key=("object_id",),
        id_order=("update_ts",),
        filed_by=partition_ts_col,
        max_lengths=max_lengths,
    )


STG_RANKS = TableSpec(
    "stg",
    "bonussystem_ranks",
    {
        "id": "bigint",
        "name": "string",
        "bonus_percent": "decimal(19,5)",
        "min_payment_threshold": "decimal(19,5)",
    },
    key=("id",),
    surrogate_id=False,
    partition_by=None,
    ranges={"bonus_percent": NON_NEGATIVE, "min_payment_threshold": NON_NEGATIVE},
)
STG_MEMBERS = TableSpec(
    "stg",
    "bonussystem_users",
    {"id": "bigint", "order_user_id": "string"},
    key=("id",),
    surrogate_id=False,
    partition_by=None,
)
STG_EVENTS = TableSpec(
    "stg",
    "bonussystem_events",
    {"id": "bigint", "event_ts": TIME, "event_type": "string", "event_value": "string"},
    key=("id",),
    surrogate_id=False,
    partition_by="year(event_ts) * 100 + month(event_ts)",
)
STG_USERS = _envelope_table_spec("ordersystem_users", object_id=MAX_ID_LENGTH)
STG_RESTAURANTS = _envelope_table_spec(
    "ordersystem_restaurants", object_id=MAX_ID_LENGTH
)
STG_ORDERS = _envelope_table_spec(
    "ordersystem_orders", "update_ts", object_id=MAX_ID_LENGTH
)
STG_COURIERS = _envelope_table_spec("api_couriers")
STG_DELIVERIES = _envelope_table_spec("api_deliveries", "update_ts")
CURSORS = TableSpec(
    "stg",
    "srv_wf_settings",
    {"workflow_key": "string", "workflow_settings": "string"},
    key=("workflow_key",),
    partition_by=None,
)

DM_USERS = TableSpec(
    "dds",
    "dm_users",
    {
        "user_id": "string",
        "user_name": "string",
        "user_login": "string",
        "update_ts": TIME,
        "read_seq": "bigint",
    },
    key=("user_id",),
    id_order=("update_ts",),
)
DM_RESTAURANTS = TableSpec(
    "dds",
    "dm_restaurants",
    {
        "restaurant_id": "string",
        "restaurant_name": "string",
        "active_from": TIME,
        "active_to": TIME,
        "read_seq": "bigint",
    },
    key=("restaurant_id",),
    id_order=("active_from",),
)
DM_PRODUCTS = TableSpec(
    "dds",
    "dm_products",
    {
        "product_id": "string",
        "restaurant_id": "bigint",
        "product_name": "string",
        "product_price": MONEY,
        "active_from": TIME,
        "active_to": TIME,
        "read_seq": "bigint",
        "line_no": "int",
    },
    key=("product_id",),
    id_order=("active_from",),
    references={"restaurant_id": DM_RESTAURANTS},
)
DM_TIMESTAMPS = TableSpec(
    "dds",
    "dm_timestamps",
    {
        "ts": TIME,
        "year": "smallint",
        "month": "smallint",
        "day": "smallint",
        "date": "date",
        "time": "string",
    },
    key=("ts",),
    id_order=("ts",),
    ranges={"year": ORDER_YEAR_RANGE, "month": MONTH_RANGE, "day": Range(1, 31)},
)
DM_COURIERS = TableSpec(
    "dds",
    "dm_couriers",
    {"courier_id": "string", "courier_name": "string", "read_seq": "bigint"},
    key=("courier_id",),
    id_order=("read_seq",),
)
DM_ORDERS = TableSpec(
    "dds",
    "dm_orders",
    {
        "order_key": "string",
        "order_status": "string",
        "restaurant_id": "bigint",
        "user_id": "bigint",
        "timestamp_id": "bigint",
        "update_ts": TIME,
        "read_seq": "bigint",
        "courier_id": "bigint",
        "delivery_id": "string",
        "delivery_read_seq": "bigint",
    },
    key=("order_key",),
    id_order=("update_ts",),
    filed_by="update_ts",
    tracked=("restaurant_id", "timestamp_id"),
    nullable=("courier_id", "delivery_id", "delivery_read_seq"),
    references={
        "restaurant_id": DM_RESTAURANTS,
        "user_id": DM_USERS,
        "timestamp_id": DM_TIMESTAMPS,
        "courier_id": DM_COURIERS,
    },
)

# Facts are partitioned by the same id ranges as their orders, so reading a month's facts
# does not need a full scan.
FCT_PRODUCT_SALES = TableSpec(
    "dds",
    "fct_product_sales",
    {
        "event_id": "bigint",
        "line_no": "int",
        "order_id": "bigint",
        "product_id": "bigint",
        "count": "int",
        "price": MONEY,
        "total_sum": MONEY,
        "bonus_payment": MONEY,
        "bonus_grant": MONEY,
        "event_ts": TIME,
    },
    key=("event_id", "line_no"),
    id_order=("order_id",),
    tracked=("order_id",),
    partition_by=id_range("order_id"),
    ranges=dict.fromkeys(
        ("count", "price", "total_sum", "bonus_payment", "bonus_grant"), NON_NEGATIVE
    ),
    references={"order_id": DM_ORDERS, "product_id": DM_PRODUCTS},
)
FCT_DELIVERIES = TableSpec(
    "dds",
    "fct_deliveries",
    {
        "delivery_id": "string",
        "order_id": "bigint",
        "courier_id": "bigint",
        "delivery_ts": TIME,
        "rate": "int",
        "sum": MONEY,
        "tip_sum": MONEY,
        "read_seq": "bigint",
    },
    key=("delivery_id",),
    id_order=("order_id",),
    tracked=("order_id", "courier_id"),
    partition_by=id_range("order_id"),
    ranges={"rate": RATING_RANGE},
    references={"order_id": DM_ORDERS, "courier_id": DM_COURIERS},
)

_SETTLEMENT_AMOUNTS = (
    "orders_total_sum",
    "orders_bonus_payment_sum",
    "orders_bonus_granted_sum",
    "order_processing_fee",
    "restaurant_reward_sum",
)
SETTLEMENT_REPORT = TableSpec(
    "cdm",
    "dm_settlement_report",
    {
        "restaurant_id": "string",
        "restaurant_name": "string",
        "settlement_date": "date",
        "orders_count": "bigint",
        **dict.fromkeys(_SETTLEMENT_AMOUNTS, MONEY),
    },
    key=("restaurant_id", "settlement_date"),
    id_order=("settlement_date",),
    partition_by="year(settlement_date) * 100 + month(settlement_date)",
    ranges=dict.fromkeys(("orders_count", *_SETTLEMENT_AMOUNTS), NON_NEGATIVE),
)
COURIER_LEDGER = TableSpec(
    "cdm",
    "dm_courier_ledger",
    {
        "courier_id": "string",
        "courier_name": "string",
        "settlement_year": "int",
        "settlement_month": "int",
        "orders_count": "bigint",
        "orders_total_sum": MONEY,
        "rate_avg": "decimal(3,2)",
        "order_processing_fee": MONEY,
        "courier_order_sum": MONEY,
        "courier_tips_sum": MONEY,
        "courier_reward_sum": MONEY,
    },
    key=("courier_id", "settlement_year", "settlement_month"),
    id_order=("settlement_year", "settlement_month"),
    partition_by="settlement_year * 100 + settlement_month",
    ranges={"settlement_month": MONTH_RANGE, "rate_avg": Range(0, 5)},
)

STAGING_TABLES = (
    STG_RANKS,
    STG_MEMBERS,
    STG_EVENTS,
    STG_USERS,
    STG_RESTAURANTS,
    STG_ORDERS,
    STG_COURIERS,
    STG_DELIVERIES,
)
MODEL_TABLES = (
    DM_USERS,
    DM_RESTAURANTS,
    DM_PRODUCTS,
    DM_TIMESTAMPS,
    DM_COURIERS,
    DM_ORDERS,
    FCT_PRODUCT_SALES,
    FCT_DELIVERIES,
)
MART_TABLES = (SETTLEMENT_REPORT, COURIER_LEDGER)
DATA_TABLES = (*STAGING_TABLES, *MODEL_TABLES, *MART_TABLES)
ALL_TABLES = (*DATA_TABLES, CURSORS)
