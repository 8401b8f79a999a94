"""Grouped sums that can be refreshed incrementally, without a full scan of the source table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tierline.operators.reshape import union_by_name
from tierline.sources.table import BatchId, Table

Expressions = Mapping[str, Column]

_ROW_COUNT_COL = "source_rows"
_SOURCE_VERSION_LABEL = "source version"


def compute_totals(
    df: DataFrame, keys: Expressions, measures: Expressions
) -> DataFrame:
    """Compute the ``source_rows`` count and the sum of each measure per key. Nulls count as 0."""
    return _sum_deltas(_compute_deltas(df, keys, measures), keys)


def refresh_totals(
    target: Table, source: Table, keys: Expressions, measures: Expressions
) -> DataFrame:
    """Incrementally refresh stored totals to the latest version of ``source``, and return them.

    Rows removed since the last refresh are subtracted and new ones added, so only the changed rows
    are read after upserts, and only the changed folders otherwise. Measures must be integers or
    decimals, which subtract exactly. Keys with no remaining rows are dropped. The refresh is
    idempotent and need not run for every source version.
    """
    snapshot = source.version()
    processed_version = target.position(_SOURCE_VERSION_LABEL)
    batch_id = BatchId(_SOURCE_VERSION_LABEL, snapshot.version)

    def recompute_totals() -> DataFrame:
        return compute_totals(source.read(snapshot.version), keys, measures)

    if processed_version is None:
        target.replace(recompute_totals(), batch_id)
    elif processed_version != snapshot.version:
        removed_df, added_df = source.difference(processed_version, snapshot.version)
        delta_dfs = [
            _compute_deltas(added_df, keys, measures),
            _compute_deltas(removed_df, keys, measures, undo=True),
        ]
        updated_df = _sum_deltas(
            union_by_name([target.read(), *delta_dfs]), keys
        ).filter(F.col(_ROW_COUNT_COL) > 0)
        observation = Observation()
        target.replace(
            updated_df.observe(observation, F.sum(_ROW_COUNT_COL).alias("rows")),
            batch_id,
        )
        # Rows in expired folders can't be subtracted, so do a full refresh if the counts differ.
        if (observation.get["rows"] or 0) != snapshot.row_count:
            target.replace(recompute_totals())
    return target.read()


def _compute_deltas(
    df: DataFrame, keys: Expressions, measures: Expressions, undo: bool = False
) -> DataFrame:
    amounts = {
        _ROW_COUNT_COL: F.lit(1),
        **{name: F.coalesce(measures[name], F.lit(0)) for name in measures},
    }
    deltas = {name: -amount if undo else amount for name, amount in amounts.items()}
    return df.select(*(expr.alias(name) for name, expr in {**keys, **deltas}.items()))


def _sum_deltas(deltas_df: DataFrame, keys: Expressions) -> DataFrame:
    measure_cols = [name for name in deltas_df.columns if name not in keys]
    return deltas_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in measure_cols)
    )
