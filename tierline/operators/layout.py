"""The physical layout of stored tables: file statistics, compaction and clustering.

Each rewrite commits a new version with the same rows, so the table stays readable if it fails.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.values import holds
from tierline.operators.joins import null_safe_join
from tierline.sources.scratch import Lookup
from tierline.sources.table import (
    FOLDER_COLUMN,
    WriteMetrics,
    Table,
    TableVersion,
    filter_by_folders,
)

MIN_TARGET_BYTES = 2 * 1024**2
MAX_TARGET_BYTES = 512 * 1024**2

_Z_ORDER_BITS = 8
_SAMPLE_ROWS = 20_000

logger = logging.getLogger(__name__)


class FileStats(NamedTuple):
    """Number and total size of a table's current data files."""

    num_files: int
    size_in_bytes: int


class LayoutChange(NamedTuple):
    """A table's file statistics before and after a rewrite."""

    before: FileStats
    after: FileStats


def describe(table: Table) -> DataFrame:
    """Return one row with the table's row, partition, file and byte counts, without a data scan."""
    snapshot = table.version()
    partition_count = (
        F.count_distinct(_partition_path(snapshot))
        if snapshot.partition_by
        else F.lit(1)
    )
    return table.data_files().agg(
        F.lit(snapshot.row_count).cast("bigint").alias("row_count"),
        partition_count.cast("bigint").alias("partition_count"),
        F.count("*").alias("num_files"),
        F.coalesce(F.sum("size_in_bytes"), F.lit(0)).alias("size_in_bytes"),
    )


def get_file_stats(table: Table) -> FileStats:
    """Return the number and total size of a table's current data files."""
    return FileStats(*describe(table).select(*FileStats._fields).first())


def choose_target_file_bytes(table: Table, size_in_bytes: int) -> int:
    """Choose the largest file size that gives each core a file to scan, within the size limits."""
    bytes_per_core = size_in_bytes // table.spark.sparkContext.defaultParallelism
    return min(max(bytes_per_core, MIN_TARGET_BYTES), MAX_TARGET_BYTES)


def compact(table: Table, target_bytes: int | None = None) -> LayoutChange:
    """Compact small files into files of about ``target_bytes``, chosen automatically by default.

    Only partitions with at least twice their target file count are rewritten, so compacting
    an already compacted table is a no-op.
    """
    snapshot = table.version()
    partitions = (
        table.data_files()
        .groupBy(_partition_path(snapshot))
        .agg(
            F.count("*").alias("files"),
            F.sum("size_in_bytes").alias("size"),
            F.collect_set(FOLDER_COLUMN).alias("folders"),
        )
        .collect()
    )
    before = FileStats(
        sum(p.files for p in partitions), sum(p.size for p in partitions)
    )
    target_bytes = target_bytes or choose_target_file_bytes(table, before.size_in_bytes)
    fragmented = [
        p for p in partitions if p.files >= 2 * math.ceil(p.size / target_bytes)
    ]
    if not fragmented:
        return LayoutChange(before, before)

    file_count = sum(
        math.ceil(partition.size / target_bytes) for partition in fragmented
    )
    folders = [folder for partition in fragmented for folder in partition.folders]
    df = filter_by_folders(table.located(), folders)
    if snapshot.partition_by:
        rows_per_file = snapshot.row_count * target_bytes / before.size_in_bytes
        compacted_df = _repartition_with_salt(
            df, snapshot.partition_by, rows_per_file, file_count
        )
    else:
        compacted_df = df.coalesce(file_count)
    table.rewrite(folders, compacted_df, WriteMetrics("COMPACT", added=0))
    return _report_layout_change(table, before)


def _repartition_with_salt(
    df: DataFrame, partition_by: Sequence[str], rows_per_file: float, file_count: int
) -> DataFrame:
    """Repartition by the partition columns and a salt, with one salt value per target file."""
    salt_counts_df = df.groupBy(*partition_by).agg(
        F.ceil(F.count("*") / rows_per_file).alias("_pieces")
    )
    joined_df = null_safe_join(df, Lookup.of(salt_counts_df).for_join(), partition_by)
    salt = F.pmod(_row_hash(df), F.col("_pieces"))
    return joined_df.repartition(file_count, *partition_by, salt)


def cluster(
    table: Table,
    columns: Sequence[str],
    target_bytes: int | None = None,
    min_files: int = 1,
) -> LayoutChange:
    """Rewrite a table so that each file covers a narrow range of ``columns``.

    This enables data skipping based on Parquet statistics. A single column is sorted; multiple
    columns are Z-ordered, which benefits each of them about equally. A value too frequent for
    one file spans several.
    """
    before = get_file_stats(table)
    target_bytes = target_bytes or choose_target_file_bytes(table, before.size_in_bytes)
    file_count = max(min_files, math.ceil(before.size_in_bytes / target_bytes))
    snapshot = table.version()
    df = table.read()
    sort_keys = [*snapshot.partition_by, *columns]
    if len(columns) > 1:
        df = with_z_order(df, columns, "_curve", snapshot.row_count)
        sort_keys = [*snapshot.partition_by, "_curve", *columns]
    partitioned_df = df.repartitionByRange(file_count, *sort_keys, _row_hash(df))
    table.replace(
        partitioned_df.sortWithinPartitions(*sort_keys).select(*snapshot.columns),
        operation="CLUSTER",
    )
    return _report_layout_change(table, before)


def with_z_order(
    df: DataFrame, columns: Sequence[str], output_col: str, row_count: int
) -> DataFrame:
    """Add each row's Z-order value over ``columns``, which may be of any orderable type.

    Each column is first mapped to equal-frequency buckets, so skewed values cover the curve
    evenly; the bits of the bucket IDs are then interleaved.
    """
    num_bits = min(_Z_ORDER_BITS, 62 // len(columns))
    bounds = _estimate_bucket_bounds(df.select(*columns), 2**num_bits, row_count)

    # Binary search yields the bucket ID's bits most significant first, as interleaving requires.
    bucket_cols = {column: f"_bucket_{column}" for column in columns}
    indexed_df = df.withColumns(dict.fromkeys(bucket_cols.values(), F.lit(0)))
    indexed_df = indexed_df.withColumn(output_col, F.lit(0).cast("bigint"))
    for bit in reversed(range(num_bits)):
        updates = {output_col: F.col(output_col)}
        for column, bucket_col in bucket_cols.items():
            bound = F.get(bounds[column], F.col(bucket_col) + 2**bit)
            in_upper_half = holds(F.col(column) >= bound).cast("int")
            updates[bucket_col] = F.col(bucket_col) + in_upper_half * 2**bit
            updates[output_col] = updates[output_col] * 2 + in_upper_half
        indexed_df = indexed_df.withColumns(updates)
    return indexed_df.select(*df.columns, output_col)


def _estimate_bucket_bounds(
    df: DataFrame, num_buckets: int, row_count: int
) -> dict[str, Column]:
    """Estimate an array of bucket lower bounds for each column from a fixed-size sample."""

    def get_lower_bounds(name: str) -> Column:
        stride = F.size(name) / num_buckets
        bucket_ids = F.sequence(F.lit(0), F.lit(num_buckets - 1))
        return F.transform(bucket_ids, lambda i: F.get(name, (i * stride).cast("int")))

    bounds_json = (
        df.sample(min(1.0, _SAMPLE_ROWS / max(row_count, 1)), seed=0)
        .agg(*(F.sort_array(F.collect_list(name)).alias(name) for name in df.columns))
        .select(*(F.to_json(get_lower_bounds(name)).alias(name) for name in df.columns))
        .first()
    )
    return {
        name: F.from_json(F.lit(bounds_json[name]), f"array<{dtype}>")
        for name, dtype in df.dtypes
    }


def _row_hash(df: DataFrame) -> Column:
    return F.xxhash64(*df.columns)


def _partition_path(snapshot: TableVersion) -> Column:
    """Extract the partition path from a file's folder, regardless of which write created it."""
    return F.substring_index(FOLDER_COLUMN, "/", -len(snapshot.partition_by))


def _report_layout_change(table: Table, before: FileStats) -> LayoutChange:
    after = get_file_stats(table)
    logger.info("%s: %d files of %d bytes became %d of %d", table.path, *before, *after)
    return LayoutChange(before, after)
