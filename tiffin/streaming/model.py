"""Streaming loads for a fact table and its downstream marts."""

from __future__ import annotations

from collections.abc import Sequence

from tiffin.plans.marts.refresh import Mart, refresh_marts
from tiffin.plans.model.loads import (
    apply_to_model,
    load_model,
    with_dimension_dependencies,
)
from tiffin.sources.landing import Sources
from tiffin.streaming.runner import StreamRunner, Streams
from tiffin.warehouse.loader import LoadSpec


def stream_fact(
    runner: StreamRunner,
    fact: LoadSpec,
    streams: Streams,
    static_sources: Sources,
    marts: Sequence[Mart] = (),
) -> None:
    """Load a fact table and its dimensions from `streams`, falling back to `static_sources`.

    Micro-batches use the same loads as the batch jobs: invalid rows are quarantined and
    unresolved rows are deferred to a later micro-batch. Marts are refreshed after each one.
    """
    warehouse = runner.warehouse
    loads = with_dimension_dependencies(fact)
    load_model(
        warehouse,
        static_sources,
        [load for load in loads if load.source not in streams],
    )

    def write_batch(batch: Sources) -> None:
        apply_to_model(warehouse, batch, loads)
        refresh_marts(warehouse, marts)

    streaming_workflows = {load.workflow for load in loads if load.source in streams}
    query_name = "-".join([fact.workflow, *streams])
    runner.run_together(
        query_name, streams, write_batch, read_once=len(streaming_workflows) > 1
    )
