"""Publish the marts as catalog tables that any Spark session or SQL tool can query by name.

No data is copied. Each month of a mart is an external table partition that points to its existing
directory, so publishing costs one catalog call per changed month and deletes no files.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tiffin.warehouse.tables import Table

_PERIOD_PROPERTY_PREFIX = "tiffin.period."


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _compact_month_folders(mart: Table) -> dict[str, str]:
    """Compact months that appends have split across folders and return each month's location."""
    base = mart.current()
    if fragmented := [
        month for month, folders in base.partitions.items() if len(folders) > 1
    ]:
        mart.publish(base, mart.draft(mart.read(fragmented)), replace=fragmented)
    partitions = mart.current().partitions
    return {month: f"{mart.path}/{folder}" for month, (folder,) in partitions.items()}


def _sync_partitions(
    spark: SparkSession, table: str, locations: dict[str, str]
) -> None:
    """Sync the table's partitions with `locations`, tracking each location in a table property."""
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect())
    existing = {
        row[0].split("=")[1] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()
    }
    for month in existing - locations.keys():
        spark.sql(f"ALTER TABLE {table} DROP PARTITION (period = {month})")
    for month, location in locations.items():
        partition = f"PARTITION (period = {month})"
        property_key = _PERIOD_PROPERTY_PREFIX + month
        if month not in existing or properties.get(property_key) != location:
            alter_clause = (
                f"{partition} SET" if month in existing else f"ADD {partition}"
            )
            spark.sql(
                f"ALTER TABLE {table} {alter_clause} LOCATION {_quote_sql_string(location)}"
            )
            spark.sql(
                f"ALTER TABLE {table} SET TBLPROPERTIES ('{property_key}' = {_quote_sql_string(location)})"
            )
    spark.catalog.refreshTable(table)


def publish_mart(mart: Table, database: str) -> str:
    """Publish the mart's current rows as the view `<database>.<mart name>` and return its name.

    The view selects the declared columns of `<mart name>_by_month`, which also has the ids and
    the partition column `period` (yyyymm). Publishing is idempotent, even after an interruption.
    """
    spark, spec = mart.spark, mart.spec
    view = f"{database}.{spec.name}"
    table = f"{database}.{spec.name}_by_month"
    columns_ddl = ", ".join(
        f"`{name}` {dtype}" for name, dtype in spec.stored_columns.items()
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl}, period INT) USING parquet"
        f" PARTITIONED BY (period) LOCATION {_quote_sql_string(f'{mart.path}/published')}"
    )
    _sync_partitions(spark, table, _compact_month_folders(mart))
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {view} AS SELECT {', '.join(spec.columns)} FROM {table}"
    )
    return view


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a catalog database at `location` if it does not already exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_sql_string(location)}"
    )
