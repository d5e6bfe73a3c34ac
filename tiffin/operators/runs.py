"""Split an ordered table into consecutive size-capped runs, keeping tied rows together.

Each run's boundary depends on the previous one, which looks inherently sequential. However, the
only state a block needs from earlier blocks is the remaining capacity of the open run, a number
from 1 to the cap. Each block therefore builds a transition table from every possible incoming
capacity to its outgoing capacity. These tables are composed with a parallel prefix scan (Hillis
and Steele, 1986), and each block then computes its own run boundaries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, first, lit

from tiffin.operators.keys import sort_globally, add_sequential_ids, number_rows
from tiffin.session import materialize, materialize_with_metrics

TIES_PER_BLOCK = 250_000


def _remaining_capacity_by_block(
    blocks: DataFrame, block_count: int, cap: int
) -> DataFrame:
    """Return the open run's remaining capacity (`lacking`) entering each `block` after the first."""

    def build_transition_table(block: pd.DataFrame) -> pd.DataFrame:
        cumulative_rows = block.sort_values("tie_no")["rows"].cumsum().to_numpy()
        thresholds = np.arange(1, cap + 1)
        while (in_block := thresholds <= cumulative_rows[-1]).any():
            thresholds[in_block] = (
                cumulative_rows[np.searchsorted(cumulative_rows, thresholds[in_block])]
                + cap
            )
        return pd.DataFrame(
            {
                "block": [block["block"].iat[0]],
                "exits": [thresholds - cumulative_rows[-1]],
            }
        )

    transitions = blocks.groupBy("block").applyInPandas(
        build_transition_table, "block bigint, exits array<bigint>"
    )
    for step in range((block_count - 1).bit_length()):
        stack_expr = f"stack(2, block, exits, NULL, block + {2**step}, NULL, exits)"
        transitions = materialize(
            transitions.selectExpr(f"{stack_expr} AS (block, own, earlier)")
            .groupBy("block")
            .agg(
                first("own", True).alias("own"), first("earlier", True).alias("earlier")
            )
            .where("own IS NOT NULL")
            .selectExpr(
                "block",
                "coalesce(transform(earlier, n -> own[int(n) - 1]), own) AS exits",
            )
        )
    return transitions.selectExpr("block + 1 AS block", f"exits[{cap - 1}] AS lacking")


def plan_capped_runs(
    rows: DataFrame, column: str, cap: int, ties_per_block: int = TIES_PER_BLOCK
) -> DataFrame:
    """Return one row per run with its `run_no`, `rows_taken` and last value of `column`.

    Each run takes the earliest `cap` remaining rows, plus any that tie with the last of them.
    """
    tie_groups, metrics = materialize_with_metrics(
        sort_globally(rows.groupBy(column).agg(count("*").alias("rows")), [column]),
        ties=count("*"),
    )
    blocks = add_sequential_ids(tie_groups, "tie_no", start=0).selectExpr(
        "*", f"tie_no div {ties_per_block} AS block"
    )
    last_tie_no = metrics["ties"] - 1
    block_count = last_tie_no // ties_per_block + 1
    if block_count > 1:
        capacities = _remaining_capacity_by_block(blocks, block_count, cap)
        blocks = blocks.join(capacities, "block", "left").fillna({"lacking": cap})
    else:
        blocks = blocks.withColumn("lacking", lit(cap))

    def split_into_runs(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("tie_no")
        cumulative_rows = block["rows"].cumsum().to_numpy()
        boundaries = [int(block["lacking"].iat[0]) - cap]
        end_indices = []
        while boundaries[-1] + cap <= cumulative_rows[-1]:
            end_indices.append(np.searchsorted(cumulative_rows, boundaries[-1] + cap))
            boundaries.append(cumulative_rows[end_indices[-1]])
        if (
            block["tie_no"].iat[-1] == last_tie_no
            and boundaries[-1] < cumulative_rows[-1]
        ):
            end_indices.append(len(block) - 1)
            boundaries.append(cumulative_rows[-1])
        return block.iloc[end_indices][[column]].assign(rows_taken=np.diff(boundaries))

    schema = f"{column} {dict(rows.dtypes)[column]}, rows_taken bigint"
    runs = materialize(blocks.groupBy("block").applyInPandas(split_into_runs, schema))
    return number_rows(runs, [column], "run_no").select("run_no", "rows_taken", column)
