"""The nine model-layer load specs and their execution order.

The loads read from the landing zone because staging keeps only the latest version of an
object, while the model needs every version, for instance when the latest one is invalid.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping

from tiffin.operators.batches import Batch, Cursor, IdWatermark
from tiffin.operators.merge import MergeRule
from tiffin.plans.model import handlers
from tiffin.sources.landing import DOCUMENT_WATERMARKS, FEED_WATERMARKS, Sources
from tiffin.warehouse import catalog
from tiffin.warehouse.loader import (
    DEFAULT_OPTIONS,
    DimensionLookup,
    LoadSpec,
    LoadOptions,
    apply_batches,
    commit_batches,
    read_next_batches,
    write_batches,
)
from tiffin.warehouse.store import Warehouse

# The cursor that holds each table's `change_seq` as of the last completed load.
PUBLISHED_MODEL = "published_model"

_RESTAURANT_FK = DimensionLookup(
    "restaurant_id", catalog.DM_RESTAURANTS, "restaurant_id", compact=True
)
_ORDER_FK = DimensionLookup("order_key", catalog.DM_ORDERS, "order_id")

USERS = LoadSpec(
    "users",
    "user_docs",
    DOCUMENT_WATERMARKS,
    handlers.extract_user_versions,
    catalog.DM_USERS,
    MergeRule(("user_id",), sequence=("update_ts", "read_seq")),
)
RESTAURANTS = LoadSpec(
    "restaurants",
    "restaurant_docs",
    DOCUMENT_WATERMARKS,
    handlers.extract_restaurant_versions,
    catalog.DM_RESTAURANTS,
    MergeRule(("restaurant_id",), sequence=("active_from", "read_seq")),
)
TIMESTAMPS = LoadSpec(
    "timestamps",
    "order_docs",
    DOCUMENT_WATERMARKS,
    handlers.extract_order_timestamps,
    catalog.DM_TIMESTAMPS,
    MergeRule(("ts",), update=(), unique_batch=True),
)
COURIERS = LoadSpec(
    "couriers",
    "courier_feed",
    FEED_WATERMARKS,
    handlers.extract_courier_versions,
    catalog.DM_COURIERS,
    MergeRule(("courier_id",), sequence=("read_seq",)),
)
PRODUCTS = LoadSpec(
    "products",
    "order_docs",
    DOCUMENT_WATERMARKS,
    handlers.extract_product_versions,
    catalog.DM_PRODUCTS,
    MergeRule(("product_id",), sequence=handlers.PRODUCT_VERSION_ORDER),
    links=(_RESTAURANT_FK,),
)
ORDERS = LoadSpec(
    "orders",
    "order_docs",
    DOCUMENT_WATERMARKS,
    handlers.extract_order_versions,
    catalog.DM_ORDERS,
    MergeRule(("order_key",), sequence=("update_ts", "read_seq")),
    links=(
        _RESTAURANT_FK,
        DimensionLookup("user_id", catalog.DM_USERS, "user_id"),
        DimensionLookup("order_ts", catalog.DM_TIMESTAMPS, "timestamp_id"),
    ),
)
SALES = LoadSpec(
    "sales_facts",
    "bonus_outbox",
    [IdWatermark("id", start=None)],
    handlers.extract_sales_lines,
    catalog.FCT_PRODUCT_SALES,
    MergeRule(("event_id", "line_no"), update=(), unique_batch=True),
    links=(
        _ORDER_FK,
        DimensionLookup("product_id", catalog.DM_PRODUCTS, "product_id", compact=True),
    ),
)
# Later versions never update a stored delivery. It is replaced only when an earlier record
# in the pending store is resolved afterwards.
DELIVERIES = LoadSpec(
    "delivery_facts",
    "delivery_feed",
    FEED_WATERMARKS,
    handlers.extract_delivery_versions,
    catalog.FCT_DELIVERIES,
    MergeRule(("delivery_id",), sequence=("read_seq",), keep="first"),
    links=(
        _ORDER_FK,
        DimensionLookup("courier_id", catalog.DM_COURIERS, "courier_id", compact=True),
    ),
)
ORDER_COURIERS = LoadSpec(
    "order_couriers",
    "delivery_feed",
    FEED_WATERMARKS,
    handlers.extract_courier_assignments,
    catalog.DM_ORDERS,
    MergeRule(("order_key",), sequence=("delivery_read_seq",), insert=False),
    links=(
        DimensionLookup("order_key", catalog.DM_ORDERS),
        DimensionLookup(
            "courier_id", catalog.DM_COURIERS, "courier_id", optional=True, compact=True
        ),
    ),
)

# Loads within a step run concurrently and depend only on earlier steps or their own table.
LOAD_STEPS = (
    (USERS, RESTAURANTS, TIMESTAMPS, COURIERS),
    (PRODUCTS, ORDERS, ORDER_COURIERS),
    (SALES, DELIVERIES),
)
MODEL_LOADS = tuple(load for step in LOAD_STEPS for load in step)
DIMENSION_LOADS = {
    load.target: load for step in LOAD_STEPS[:2] for load in step if load.rule.insert
}


def with_dimension_dependencies(*loads: LoadSpec) -> list[LoadSpec]:
    """Return the given loads plus the dimension loads they transitively depend on."""
    dependencies = [
        DIMENSION_LOADS[lookup.dimension] for load in loads for lookup in load.links
    ]
    return [*loads, *with_dimension_dependencies(*dependencies)] if loads else []


def _group_loads_by_step(loads: Collection[LoadSpec]) -> Iterator[list[LoadSpec]]:
    """Yield the distinct loads for each step, with update-only loads last."""
    distinct_loads = {load.workflow: load for load in loads}.values()
    for step in LOAD_STEPS:
        step_loads = [
            load
            for load in distinct_loads
            if load.target in {spec.target for spec in step}
        ]
        yield sorted(step_loads, key=lambda load: not load.rule.insert)


def _build_completion_cursor(
    warehouse: Warehouse, loads: Collection[LoadSpec]
) -> dict[str, Cursor]:
    """Build the cursor that marks the loads' target tables complete, preserving other entries."""
    change_seqs = dict(warehouse.cursors.get(PUBLISHED_MODEL))
    change_seqs |= {
        load.target.name: warehouse.table(load.target).current().change_seq
        for load in loads
    }
    return {PUBLISHED_MODEL: change_seqs}


def load_model(
    warehouse: Warehouse,
    sources: Sources,
    loads: Collection[LoadSpec] = MODEL_LOADS,
    options: LoadOptions = DEFAULT_OPTIONS,
    batches: Mapping[str, Batch] | None = None,
) -> dict[str, int]:
    """Incrementally load the model and return the number of rows read per workflow.

    Tables are marked complete only at the end. Marts and reports reject a table that has
    changed since, so they never read a partially loaded model. Dimension cursors are committed
    before the fact loads start, so a failure there reruns only the facts. Pass `batches` to
    reuse the result of an earlier `read_next_batches` call.
    """
    batches = batches or read_next_batches(warehouse, loads, sources, options)
    *dimension_steps, fact_loads = _group_loads_by_step(loads)
    for step in dimension_steps:
        write_batches(warehouse, step, batches, options)
    if fact_loads:
        dimension_workflows = [
            load.workflow for step in dimension_steps for load in step
        ]
        commit_batches(
            warehouse, {workflow: batches[workflow] for workflow in dimension_workflows}
        )
        write_batches(warehouse, fact_loads, batches, options)
    return commit_batches(
        warehouse, batches, **_build_completion_cursor(warehouse, loads)
    )


def apply_to_model(
    warehouse: Warehouse, batches: Sources, loads: Collection[LoadSpec]
) -> None:
    """Apply caller-supplied batches like `load_model`, without reading or advancing load cursors."""
    for step in _group_loads_by_step(
        [load for load in loads if load.source in batches]
    ):
        apply_batches(warehouse, [(load, batches[load.source]) for load in step])
    warehouse.cursors.save(_build_completion_cursor(warehouse, loads))
