"""Deduplication by key or by entire row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DUPLICATE_COUNT_COL = "_copies"


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column] = (),
    with_copies: bool = False,
) -> DataFrame:
    """Return the latest row for each key, treating null keys as equal.

    Keeps the row with the greatest ``order_by`` values. Ties go to the greatest remaining columns,
    compared in order with nulls lowest, so the result is independent of row order. Partial
    aggregation shuffles at most one row per key from each task. ``with_copies`` adds each key's
    input row count as ``DUPLICATE_COUNT_COL``.
    """
    order_cols = [
        (F.col(column) if isinstance(column, str) else column).alias(f"_newest_{index}")
        for index, column in enumerate(order_by)
    ]
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *value_cols)).alias("_winner"),
        F.count("*").alias(DUPLICATE_COUNT_COL),
    )
    output_cols = [name if name in keys else f"_winner.{name}" for name in df.columns]
    return latest_df.select(
        *output_cols, *([DUPLICATE_COUNT_COL] if with_copies else [])
    )


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return distinct rows with their counts in ``DUPLICATE_COUNT_COL``. Nulls compare equal."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(DUPLICATE_COUNT_COL))
