"""Exact and approximate quantiles of several columns at once.

Both forms return the ``by`` columns, ``column_name``, ``value_count`` and ``quantile``. Null
and NaN are ignored, and a column with no remaining values has a null quantile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.values import nan_to_null
from tierline.operators.ordering import (
    PRECEDING_TOTAL_COL,
    GROUP_TOTAL_COL,
    with_running_total,
)
from tierline.operators.reshape import explode_records, union_by_name


def exact_quantiles(
    rows: DataFrame, columns: Sequence[str], fraction: float, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the quantile at sorted position ``fraction * (n - 1)``, with linear interpolation.

    Spark's ``percentile`` holds all of a group's distinct values in one task's memory. This
    counts each distinct value and finds the position in a distributed running total instead.
    """
    group_keys = [*by, "column_name"]
    counts_df = (
        _unpivot_values(rows, columns, by)
        .groupBy(*group_keys, "value")
        .agg(F.count("value").alias("copies"))
    )
    cumulative_df = with_running_total(
        counts_df, F.col("copies"), ["value"], group_keys
    )
    position = fraction * (F.col(GROUP_TOTAL_COL) - 1)
    is_bounding_value = (F.col(PRECEDING_TOTAL_COL) <= F.ceil(position)) & (
        F.col(PRECEDING_TOTAL_COL) + F.col("copies") > F.floor(position)
    )
    low, high = F.min("value"), F.max("value")
    interpolated = low + (high - low) * (position - F.floor(position))
    return (
        cumulative_df.filter(is_bounding_value | (F.col(GROUP_TOTAL_COL) == 0))
        .groupBy(*group_keys, GROUP_TOTAL_COL)
        .agg(F.when(low == high, low).otherwise(interpolated).alias("quantile"))
        .withColumnRenamed(GROUP_TOTAL_COL, "value_count")
    )


def get_values_at_positions(
    rows: DataFrame, columns: Sequence[str], positions: Sequence[int]
) -> DataFrame:
    """Return the ``value`` at each zero-based sorted ``position`` for each ``column_name``."""
    values_df = _unpivot_values(rows, columns, ()).dropna()
    counts_df = values_df.groupBy("column_name", "value").agg(
        F.count("*").alias("copies")
    )
    cumulative_df = with_running_total(
        counts_df, F.col("copies"), ["value"], ["column_name"]
    )
    first = F.col(PRECEDING_TOTAL_COL)
    last = F.col(PRECEDING_TOTAL_COL) + F.col("copies") - 1
    matched_positions = F.filter(
        F.lit(sorted(set(positions))), lambda pos: pos.between(first, last)
    )
    return cumulative_df.select(
        "column_name", F.explode(matched_positions).alias("position"), "value"
    )


def approximate_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    fraction: float,
    by: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate a quantile in one pass, to within ``rank_error * n`` of its exact rank."""
    estimate = F.percentile_approx("value", fraction, round(1 / rank_error))
    return (
        _unpivot_values(rows, columns, by)
        .groupBy(*by, "column_name")
        .agg(F.count("value").alias("value_count"), estimate.alias("quantile"))
    )


def _unpivot_values(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    if not by:
        # An all-null row doesn't affect the quantiles, but gives every column a result on empty input.
        null_row_df = rows.sparkSession.range(1, numPartitions=1).select()
        rows = union_by_name([rows.select(*columns), null_row_df])
    records = (
        {"column_name": name, "value": nan_to_null(F.col(name).cast("double"))}
        for name in columns
    )
    return rows.select(*by, explode_records(records))
