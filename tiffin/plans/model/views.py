"""Analytical views of the model, with business keys and order columns denormalized into facts.

The views return the same rows whether read from a warehouse or derived directly from the sources.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.operators.keys import join_dimension
from tiffin.operators.merge import deduplicate_batch
from tiffin.plans.model import loads
from tiffin.session import materialize
from tiffin.sources.landing import LandingZone, Sources
from tiffin.warehouse.catalog import DM_COURIERS, DM_ORDERS, DM_TIMESTAMPS
from tiffin.warehouse.loader import DimensionLookup, LoadSpec, get_valid_rows
from tiffin.warehouse.store import Warehouse
from tiffin.warehouse.tables import Table, TableSpec

ORDER_COLUMNS = ("order_key", "order_status", "restaurant_id", "user_id", "order_ts")
IS_CLOSED = "order_status = 'CLOSED'"


class IncompleteModelError(LookupError):
    """Raised when no load has completed, or a later load is running or failed and needs a rerun."""


def aggregate_order_totals(sales: DataFrame) -> DataFrame:
    """Sum sales lines per order, grouping by the `ORDER_COLUMNS` present in the input."""
    aggregations = (
        F.sum(name).alias(name)
        for name in ("total_sum", "bonus_payment", "bonus_grant")
    )
    return sales.groupBy(
        *(name for name in ORDER_COLUMNS if name in sales.columns)
    ).agg(*aggregations)


class Model(ABC):
    """Base class that exposes dimensions and facts as lazy DataFrames."""

    @abstractmethod
    def rows(self, load: LoadSpec) -> DataFrame:
        """Return the rows of a load's target table, with business keys."""

    def keys(self, load: LoadSpec) -> DataFrame:
        """Return the business keys of a dimension."""
        return self.rows(load).select(*load.target.key)

    @cached_property
    def restaurants(self) -> DataFrame:
        """Every restaurant with its current name."""
        return self.rows(loads.RESTAURANTS).select("restaurant_id", "restaurant_name")

    @cached_property
    def couriers(self) -> DataFrame:
        """Every courier with their latest name."""
        return self.rows(loads.COURIERS).select("courier_id", "courier_name")

    @cached_property
    def products(self) -> DataFrame:
        """The latest version of each product, derived from order items."""
        return self.rows(loads.PRODUCTS)

    @cached_property
    def orders(self) -> DataFrame:
        """The current version of each order, with `ORDER_COLUMNS`, `update_ts` and `read_seq`."""
        return self.rows(loads.ORDERS).select(*ORDER_COLUMNS, "update_ts", "read_seq")

    @cached_property
    def sales(self) -> DataFrame:
        """Every paid order line, with the `ORDER_COLUMNS` of its order."""
        return self.rows(loads.SALES)

    @cached_property
    def deliveries(self) -> DataFrame:
        """Every delivery, with the `ORDER_COLUMNS` of its order."""
        return self.rows(loads.DELIVERIES)

    @cached_property
    def paid_orders(self) -> DataFrame:
        """Sales totals for every order that has sales lines."""
        return aggregate_order_totals(self.sales)

    @cached_property
    def named_deliveries(self) -> DataFrame:
        """Deliveries enriched with `courier_name`."""
        return join_dimension(self.deliveries, self.couriers, "courier_id")

    def computing_orders_once(self) -> Model:
        """Return a model for queries that reuse `orders`. Subclasses may materialize it."""
        return self


class SourceModel(Model):
    """A model derived directly from `sources`, equivalent to a full load but not persisted."""

    def __init__(self, sources: Sources):
        self.sources = sources
        self._valid_rows: dict[str, DataFrame] = {}

    def _valid(self, load: LoadSpec) -> DataFrame:
        if load.workflow not in self._valid_rows:
            self._valid_rows[load.workflow] = get_valid_rows(
                load.handler(self.sources[load.source])
            )
        return self._valid_rows[load.workflow]

    def _resolvable(
        self, df: DataFrame, lookups: Collection[DimensionLookup]
    ) -> DataFrame:
        """Keep rows whose foreign keys all resolve. The order join adds columns, so it runs last."""
        for lookup in sorted(lookups, key=lambda lookup: lookup.dimension is DM_ORDERS):
            if lookup.dimension is DM_ORDERS:
                df = join_dimension(
                    df, self.orders.select(*ORDER_COLUMNS), lookup.column
                )
            # A valid order's timestamp always exists in the time dimension, so skip that join.
            elif lookup.dimension is not DM_TIMESTAMPS:
                dimension_keys = self.keys(loads.DIMENSION_LOADS[lookup.dimension])
                df = join_dimension(df, dimension_keys, lookup.column, "left_semi")
        return df

    def _resolvable_but_for(
        self, load: LoadSpec, excluded_dimension: TableSpec
    ) -> DataFrame:
        lookups = [
            lookup
            for lookup in load.links
            if lookup.dimension is not excluded_dimension
        ]
        return self._resolvable(self._valid(load), lookups)

    def keys(self, load: LoadSpec) -> DataFrame:
        return (
            self._resolvable(self._valid(load), load.links)
            .select(*load.target.key)
            .distinct()
        )

    def rows(self, load: LoadSpec) -> DataFrame:
        return deduplicate_batch(
            self._resolvable(self._valid(load), load.links), load.rule
        )

    @cached_property
    def paid_orders(self) -> DataFrame:
        totals = aggregate_order_totals(
            self._resolvable_but_for(loads.SALES, DM_ORDERS)
        )
        return totals.join(self.orders.select(*ORDER_COLUMNS), "order_key")

    @cached_property
    def named_deliveries(self) -> DataFrame:
        versions = self._resolvable_but_for(loads.DELIVERIES, DM_COURIERS)
        return deduplicate_batch(
            join_dimension(versions, self.couriers, "courier_id"), loads.DELIVERIES.rule
        )

    def computing_orders_once(self) -> Model:
        model = SourceModel(self.sources)
        model.orders = materialize(self.orders)
        return model


class StoredModel(Model):
    """The model stored in the warehouse as of the last completed load."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.change_seqs = warehouse.cursors.get(loads.PUBLISHED_MODEL)
        if not self.change_seqs:
            raise IncompleteModelError(
                f"no model has been loaded into {warehouse.root}"
            )

    def complete(self, spec: TableSpec) -> Table:
        """Return a model table, raising an error if an incomplete load has written to it."""
        table = self.warehouse.table(spec)
        pointer = table.current()
        if pointer.partitions and pointer.change_seq != self.change_seqs.get(spec.name):
            raise IncompleteModelError(f"a load of {spec.name} has not finished")
        return table

    def table(self, spec: TableSpec) -> DataFrame:
        """Read a table as stored, with surrogate keys."""
        return self.complete(spec).read()

    def with_ids(self, spec: TableSpec, ids: DataFrame) -> DataFrame:
        """Return the stored rows whose surrogate key is in the single-column DataFrame `ids`."""
        ids = ids.toDF("id")
        return (
            self.complete(spec).candidates(ids).join(ids.distinct(), "id", "left_semi")
        )

    def _followed(self, load: LoadSpec) -> DataFrame:
        df = self.table(load.target)
        for lookup in load.links:
            if lookup.dimension is DM_ORDERS:
                dimension_df = self._followed(loads.ORDERS)
                select_exprs = ORDER_COLUMNS
            else:
                dimension_df = self.table(lookup.dimension)
                select_exprs = [
                    f"{key} AS {lookup.column}" for key in lookup.dimension.key
                ]
            df = (
                df.withColumnRenamed(lookup.stored_as, "_parent_id")
                .join(
                    dimension_df.selectExpr("id AS _parent_id", *select_exprs),
                    "_parent_id",
                )
                .drop("_parent_id")
            )
        return df

    def rows(self, load: LoadSpec) -> DataFrame:
        return self._followed(load).drop("id", "change_seq", "filed_on")


def open_model(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> Model:
    """Return the stored model if `warehouse_dir` is set, else derive it from the landing zone."""
    if warehouse_dir:
        return StoredModel(Warehouse(spark, warehouse_dir))
    return SourceModel(LandingZone(spark, source_dir))
