"""Test helpers for building small landing datasets and comparing results."""

from __future__ import annotations

import io
import json
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiffin.definitions import expand_query
from tiffin.sources.landing import SCHEMAS

parse_ts = datetime.fromisoformat


def write_landing(landing_dir: Path, **tables: list[tuple]) -> str:
    """Write all source tables to a landing directory. Omitted tables are written empty."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), landing_dir / f"{name}.parquet"
        )
    return str(landing_dir)


def run_query(source_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL against a landing directory, expanding any library SQL definitions."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(expand_query(sql)).to_arrow_table()


def _to_multiset(table: pa.Table, columns: list[str]) -> Counter:
    values = (table[name].to_pylist() for name in columns)
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row)
        for row in zip(*values)
    )


def assert_same_rows(df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns and rows match, counting duplicates and ignoring order."""
    assert sorted(df.columns) == sorted(expected.column_names)
    actual_rows = _to_multiset(df.toArrow(), df.columns)
    expected_rows = _to_multiset(expected, df.columns)
    extra = list(actual_rows - expected_rows)[:5]
    missing = list(expected_rows - actual_rows)[:5]
    assert not extra and not missing, f"unexpected rows {extra}, missing rows {missing}"


def assert_matches_definition(df: DataFrame, source_dir: str, name: str) -> None:
    """Assert that the DataFrame matches the output of the named SQL definition."""
    assert_same_rows(df, run_query(source_dir, f"FROM ({{{name}}})"))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) of a small DataFrame as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def make_user(seq, user_id="u1", name="Anna", login="anna", changed="2024-01-01 09:00"):
    return seq, user_id, name, login, parse_ts(changed)


def make_restaurant(
    seq, restaurant_id="r1", name="Corner Cafe", changed="2024-01-01 09:00"
):
    return seq, restaurant_id, name, parse_ts(changed)


def make_order(
    seq,
    order_id="o1",
    placed="2024-01-31 23:50",
    changed=None,
    status="CLOSED",
    restaurant_id="r1",
    user_id="u1",
    products=("p1", "p2"),
):
    items = [
        {"id": p, "name": f"Dish {p}", "price": Decimal("100.00")} for p in products
    ]
    entity_refs = {"id": restaurant_id}, {"id": user_id}
    return (
        seq,
        order_id,
        parse_ts(placed),
        parse_ts(changed or placed),
        status,
        *entity_refs,
        items,
        None,
    )


def make_line_item(
    product_id="p1", cost=100, bonus_paid=0, bonus_granted=0, **overrides
):
    fields = {
        "product_id": product_id,
        "quantity": 1,
        "price": cost,
        "product_cost": cost,
    }
    return {
        **fields,
        "bonus_payment": bonus_paid,
        "bonus_grant": bonus_granted,
        **overrides,
    }


def make_payment(event_id, order_id="o1", lines=(), event_ts="2024-01-31 23:55"):
    payload = {
        "order_id": order_id,
        "product_payments": list(lines) or [make_line_item()],
    }
    return event_id, parse_ts(event_ts), "bonus_transaction", json.dumps(payload)


def make_courier(seq, courier_id="c1", name="Sam Lee", fetched="2024-02-01"):
    return seq, parse_ts(fetched), json.dumps({"_id": courier_id, "name": name})


def make_delivery(seq, delivery_id="d1", fetched="2024-02-02", **overrides):
    payload = {
        "delivery_id": delivery_id,
        "order_id": "o1",
        "courier_id": "c1",
        "order_ts": "2024-01-31 23:50:00",
        "delivery_ts": "2024-02-01 00:20:00.123",
        "rate": 5,
        "sum": 350.10,
        "tip_sum": 20,
    }
    return seq, parse_ts(fetched), json.dumps(payload | overrides)
