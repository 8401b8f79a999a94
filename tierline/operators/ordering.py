"""Row numbers, ranks and top-N queries without sorting a table or group in a single task.

A window function needs each group in a single task. Here rows are instead range-partitioned
into similar sizes, counted within their partition, and offset by the counts of the preceding
partitions. Range bounds are sampled, so the partitions are materialized before they are counted.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tierline.operators.joins import join_lookup, null_safe_join
from tierline.operators.reshape import tag_matches
from tierline.sources.scratch import Lookup, materialize
from tierline.steps import map_concurrently

SortOrder = Sequence[str | Column]

PRECEDING_TOTAL_COL = "_before"
GROUP_TOTAL_COL = "_group_total"

_RANGE_ID_COL = "_range"
# monotonically_increasing_id stores the row index in its low bits and the partition ID above them.
_INDEX_BITS = 33


def with_row_number(
    rows: DataFrame, order_by: SortOrder, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers, sorted by ``order_by``. Ties are broken arbitrarily."""
    # Using the input partition ID as the last range key spreads heavy ties across partitions.
    partitioned_df = materialize(
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .select(*rows.columns, F.monotonically_increasing_id().alias("_slot"))
    )
    partition_id = F.shiftright("_slot", _INDEX_BITS).cast("int")
    sizes = dict(partitioned_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=start
    )
    offset = F.get(
        F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>"), partition_id
    )
    local_index = F.col("_slot").bitwiseAND(2**_INDEX_BITS - 1)
    return partitioned_df.select(
        *rows.columns, (offset + local_index).alias(output_col)
    )


def with_running_total(
    rows: DataFrame, weight: Column, order_by: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    """Add the sum of ``weight`` over the preceding rows in each group, and over the whole group.

    The new columns are ``PRECEDING_TOTAL_COL`` and ``GROUP_TOTAL_COL``. Rows must be unique on
    ``by`` and ``order_by`` combined; null keys in ``by`` form their own groups.
    """
    group_keys = [*by, "_whole"]
    observation = Observation()
    partitioned_df = materialize(
        rows.repartitionByRange(*by, *order_by)
        .withColumns(
            {
                "_whole": F.lit(0),
                "_weight": weight,
                _RANGE_ID_COL: F.spark_partition_id(),
            }
        )
        .observe(observation, F.max(_RANGE_ID_COL).alias("last"))
    )
    local_window = Window.partitionBy(_RANGE_ID_COL, *group_keys)
    running_window = local_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals_df = partitioned_df.withColumns(
        {
            PRECEDING_TOTAL_COL: F.sum("_weight").over(running_window)
            - F.col("_weight"),
            GROUP_TOTAL_COL: F.sum("_weight").over(local_window),
        }
    )
    if observation.get["last"]:
        # Each range boundary splits at most one group, so at most two rows per range are broadcast.
        offsets_df = F.broadcast(_compute_range_offsets(partitioned_df, group_keys))
        totals_df = null_safe_join(
            totals_df, offsets_df, [_RANGE_ID_COL, *group_keys], "left"
        ).withColumns(
            {
                PRECEDING_TOTAL_COL: F.col(PRECEDING_TOTAL_COL)
                + F.coalesce("_earlier", F.lit(0)),
                GROUP_TOTAL_COL: F.col(GROUP_TOTAL_COL)
                + F.coalesce("_other", F.lit(0)),
            }
        )
    return totals_df.select(*rows.columns, PRECEDING_TOTAL_COL, GROUP_TOTAL_COL)


def _compute_range_offsets(
    partitioned_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Sum each split group's weight in preceding (``_earlier``) and other (``_other``) ranges."""
    group_window = Window.partitionBy(*group_keys)
    return (
        partitioned_df.groupBy(_RANGE_ID_COL, *group_keys)
        .agg(F.sum("_weight").alias("_piece"))
        .select(
            _RANGE_ID_COL,
            *group_keys,
            (
                F.sum("_piece").over(group_window.orderBy(_RANGE_ID_COL))
                - F.col("_piece")
            ).alias("_earlier"),
            (F.sum("_piece").over(group_window) - F.col("_piece")).alias("_other"),
        )
        .filter(F.col("_other") != 0)
    )


def rank_rows(
    rows: DataFrame, score: Column, ranks: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add ranks by descending score: ties share a rank and leave gaps, null scores come last.

    ``ranks`` maps each output column to its grouping columns, which are empty for a global
    rank. Only the distinct scores are sorted, which suits low-cardinality scores such as
    prices. ``rows`` is evaluated more than once, so its scores must be deterministic.
    """
    scored_df = rows.withColumn("_score", score)

    def build_rank_lookup(rank_col: str) -> Lookup:
        by = ranks[rank_col]
        counts_df = scored_df.groupBy(*by, "_score").count()
        cumulative_df = with_running_total(
            counts_df, F.col("count"), [F.desc_nulls_last("_score")], by
        )
        return Lookup.of(
            cumulative_df.select(
                *by, "_score", (F.col(PRECEDING_TOTAL_COL) + 1).alias(rank_col)
            )
        )

    ranked_df = scored_df
    for by, lookup in zip(
        ranks.values(), map_concurrently(rows.sparkSession, build_rank_lookup, ranks)
    ):
        ranked_df = join_lookup(ranked_df, lookup, [*by, "_score"], nulls_equal=True)
    return ranked_df.drop("_score")


def top_rows(
    rows: DataFrame, order_by: SortOrder, n: int, output_col: str = "position"
) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, numbered from 1, without a full sort."""
    top_df = (
        rows.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_df.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias(output_col), "*"
    )


def top_rows_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order_by: SortOrder,
    n: int,
    output_col: str = "position",
) -> DataFrame:
    """Return each group's top ``n`` rows by ``order_by``, numbered from 1.

    Spark applies the limit before the shuffle too, so a group receives at most ``n`` rows
    from each task (for limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``).
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return rows.withColumn(output_col, row_number).filter(F.col(output_col) <= n)


def slice_rows(
    rows: DataFrame, order_by: SortOrder, slices: Mapping[str, slice]
) -> DataFrame:
    """Apply named Python slices to the rows sorted by ``order_by``. Bounds may be negative.

    Returns one row per ``slice_name`` and zero-based global ``position``.
    """
    if any(bounds.step is not None for bounds in slices.values()):
        raise ValueError("a slice takes consecutive rows and has no step")
    numbered_df = with_row_number(rows, order_by, "position", start=0).select(
        "position", *rows.columns
    )
    positions = range(numbered_df.count())
    conditions = {
        name: F.col("position").between(
            positions[bounds].start, positions[bounds].stop - 1
        )
        for name, bounds in slices.items()
    }
    return tag_matches(numbered_df, conditions, "slice_name")
