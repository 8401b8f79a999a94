"""Updates, deletes and upserts.

Changes to stored tables are copy-on-write: find the folders containing affected rows, reading
only the columns needed to match them, then rewrite just those folders as a new version.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.values import all_of, holds
from tierline.operators.dedup import (
    DUPLICATE_COUNT_COL,
    deduplicate_with_counts,
    get_latest_per_key,
)
from tierline.operators.joins import null_safe_join
from tierline.operators.reshape import union_with_label
from tierline.sources.scratch import Lookup
from tierline.sources.table import (
    FOLDER_COLUMN,
    BatchId,
    WriteMetrics,
    Table,
    TableVersion,
    filter_by_folders,
)


def update_where(
    df: DataFrame, condition: Column, updates: Mapping[str, Column]
) -> DataFrame:
    """Update rows that match the condition. All new values are computed from the original row."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows that match the condition. Rows where it evaluates to null are kept."""
    return df.filter(~holds(condition))


def update_table(
    table: Table, condition: Column, updates: Mapping[str, Column]
) -> TableVersion:
    """Apply :func:`update_where` to a stored table."""
    target_df = table.located()
    affected = _find_affected_folders(target_df, target_df.filter(condition))
    metrics = WriteMetrics("UPDATE", removed=affected.matches, added=affected.matches)
    return table.rewrite(
        affected.folders, update_where(affected.rows, condition, updates), metrics
    )


def delete_from_table(table: Table, condition: Column) -> TableVersion:
    """Apply :func:`delete_where` to a stored table."""
    target_df = table.located()
    affected = _find_affected_folders(target_df, target_df.filter(condition))
    metrics = WriteMetrics("DELETE", removed=affected.matches, added=0)
    return table.rewrite(
        affected.folders, delete_where(affected.rows, condition), metrics
    )


def overwrite_partitions(
    table: Table, condition: Column, df: DataFrame
) -> TableVersion:
    """Drop the partitions that match a partition predicate and append ``df``, in one version."""
    if not table.row_count():
        return table.replace(df)
    target_df = table.located()
    # The alias hides the non-partition columns, so a condition on one of them fails instead of
    # dropping rows that don't match it.
    partitions_df = target_df.select(
        *table.version().partition_by, FOLDER_COLUMN
    ).alias("partitions")
    affected = _find_affected_folders(target_df, partitions_df.filter(condition))
    return table.rewrite(
        affected.folders, df, WriteMetrics("WRITE", removed=affected.matches)
    )


def upsert_into_table(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    batch_id: BatchId | None = None,
    check_keys: bool = True,
) -> TableVersion:
    """Replace target rows whose key is in ``source_df`` and insert the remaining source rows.

    Null keys never match, so those rows are always inserted. Duplicate non-null source keys raise
    ``ValueError``; pass ``check_keys=False`` to skip the check for an already deduplicated source.
    ``source_df`` is read more than once, so materialize it if it is expensive to compute.
    """
    if check_keys:
        _require_unique_keys(source_df.select(*keys).dropna())
    return _merge(
        table, source_df, keys, lambda _matched: source_df, batch_id, nulls_match=False
    )


def upsert_latest_into_table(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    batch_id: BatchId | None = None,
) -> TableVersion:
    """Upsert, keeping the latest row per key by ``order_by`` regardless of arrival order.

    ``source_df`` must have one row per key and is read more than once. Rows are compared as in
    :func:`get_latest_per_key`, which treats null keys as equal.
    """

    def keep_latest(matched_df: DataFrame) -> DataFrame:
        return get_latest_per_key(matched_df.unionByName(source_df), keys, order_by)

    return _merge(table, source_df, keys, keep_latest, batch_id, nulls_match=True)


def diff_versions(table: Table, old_version: int, new_version: int) -> DataFrame:
    """Return the rows that differ between two versions, without reading the data they share.

    ``copies_gained`` is negative for removed rows. Nulls compare equal.
    """
    removed_df, added_df = table.difference(old_version, new_version)
    changes_df = union_with_label({-1: removed_df, 1: added_df}, "copies_gained")
    net_df = changes_df.groupBy(*changes_df.columns[1:]).agg(
        F.sum("copies_gained").alias("copies_gained")
    )
    return net_df.filter(F.col("copies_gained") != 0)


class _AffectedFolders(NamedTuple):
    """The folders containing matching rows, the match count, and all rows in those folders."""

    folders: list[str]
    matches: int
    rows: DataFrame


def _find_affected_folders(
    target_df: DataFrame, matched_df: DataFrame
) -> _AffectedFolders:
    counts = dict(matched_df.groupBy(FOLDER_COLUMN).count().collect())
    return _AffectedFolders(
        list(counts), sum(counts.values()), filter_by_folders(target_df, counts)
    )


def _merge(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    resolve: Callable[[DataFrame], DataFrame],
    batch_id: BatchId | None,
    nulls_match: bool,
) -> TableVersion:
    """Replace matched target rows with ``resolve(matched_df)``, one row per source row."""
    if committed_version := table.written(batch_id):
        return committed_version
    if not table.row_count():
        return table.replace(source_df, batch_id)
    target_df = table.located()
    source_keys_df = source_df.select(*keys)
    in_key_range = _key_range_filter(source_keys_df, nulls_match)
    key_matches_df = null_safe_join(
        target_df.filter(in_key_range), source_keys_df, keys, "left_semi"
    )
    # Matched keys are usually few enough to broadcast, so other rows are copied without a shuffle.
    matched_keys = Lookup.of(key_matches_df.select(*keys, FOLDER_COLUMN))
    affected = _find_affected_folders(target_df, matched_keys.rows)
    matched_df, unmatched_df = (
        null_safe_join(
            affected.rows, matched_keys.for_join().drop(FOLDER_COLUMN), keys, how
        )
        for how in ("left_semi", "left_anti")
    )
    return table.merge(
        affected.folders, matched_df, unmatched_df, resolve(matched_df), batch_id
    )


def _require_unique_keys(keys_df: DataFrame) -> None:
    duplicate = (
        deduplicate_with_counts(keys_df)
        .filter(F.col(DUPLICATE_COUNT_COL) > 1)
        .drop(DUPLICATE_COUNT_COL)
        .first()
    )
    if duplicate is not None:
        raise ValueError(f"the source has several rows for {duplicate.asDict()}")


def _key_range_filter(keys_df: DataFrame, include_nulls: bool) -> Column:
    """Build a predicate covering the min/max range of each key column.

    Keys tend to increase over time, so Parquet statistics can skip most old data. Timestamps are
    excluded because converting them to literals would go through the driver's local time zone.
    """
    columns = [
        name
        for name, data_type in keys_df.dtypes
        if not data_type.startswith("timestamp")
    ]
    _, *ranges = keys_df.agg(
        F.count("*"), *(F.array(F.min(c), F.max(c)) for c in columns)
    ).first()
    return all_of(
        F.col(name).between(*bounds) | (F.isnull(name) & include_nulls)
        for name, bounds in zip(columns, ranges)
    )
