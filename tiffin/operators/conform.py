"""Conform batches with different schemas to one declared schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tiffin.functions.payloads import CONVERTERS, TEXT


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _cast_column(value: Column, source_type: str, target_type: str) -> Column:
    if source_type == target_type:
        return value
    if target_type in CONVERTERS and source_type in ("variant", TEXT):
        return CONVERTERS[target_type](value.cast("variant"))
    return value.try_cast(target_type)


def conform(
    batch: DataFrame,
    columns: Mapping[str, str],
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Select the declared columns and cast them to their declared types.

    Defaults apply only to columns missing from the batch. In existing columns, nulls and
    values that fail to cast yield null, never the default.
    """
    source_types = dict(batch.dtypes)

    def conform_column(name: str, target_type: str) -> Column:
        if name in source_types:
            return _cast_column(col(name), source_types[name], target_type)
        return lit((defaults or {}).get(name)).cast(target_type)

    return batch.select(
        *(
            conform_column(name, target_type).alias(name)
            for name, target_type in columns.items()
        )
    )


def conform_batches(
    batches: Iterable[DataFrame],
    columns: Mapping[str, str],
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Conform each batch separately, then union the results."""
    return union_all(conform(batch, columns, defaults) for batch in batches)
