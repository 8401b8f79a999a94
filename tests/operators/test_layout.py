"""Tests for file compaction and clustering."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.comparing import assert_rows
from tierline.operators import layout
from tierline.sources.table import FILE_COLUMN


@pytest.fixture
def orders(spark):
    order_id = F.col("id")
    customer = F.when(order_id % 3 == 0, "hot").when(
        order_id % 50 > 0, F.hex(order_id % 701)
    )
    day = F.pmod(F.xxhash64("id"), F.lit(20)).cast("int")
    return spark.range(6000).select("id", customer.alias("customer"), day.alias("day"))


def file_ranges(table, column):
    ranges = (
        table.located()
        .groupBy(FILE_COLUMN)
        .agg(F.min(column), F.max(column), F.count("*"))
        .collect()
    )
    return sorted(tuple(row[1:]) for row in ranges if row[1] is not None)


def test_compaction_preserves_rows_and_is_idempotent(lake, orders):
    table = lake.table("test.orders")
    table.replace(orders.filter("id < 3000").repartition(8))
    table.append(orders.filter("id >= 3000").repartition(8))
    data_files = list(Path(table.path).rglob("*.parquet"))
    assert layout.get_file_stats(table) == (
        16,
        sum(path.stat().st_size for path in data_files),
    )

    target_bytes = layout.get_file_stats(table).size_in_bytes // 2 + 1
    assert layout.compact(table, target_bytes).after.num_files == 2
    assert_rows(table.read(), orders.collect())
    second_result = layout.compact(table, target_bytes)
    assert second_result.after == second_result.before
    assert (table.version().version, table.row_count()) == (2, 6000)


def test_compaction_skips_compact_partitions_and_splits_skewed_partition(spark, lake):
    df = spark.range(40_000).select(
        F.xxhash64("id").alias("noise"), F.lit("é 1%").alias("part")
    )
    table = lake.table("test.rows", partition_by=["part"])
    table.replace(df.repartition(24))
    table.append(df.limit(5).withColumn("part", F.lit("sound")))
    unaffected_files = {
        path for path in table.read().inputFiles() if "part=sound" in path
    }

    result = layout.compact(table, layout.get_file_stats(table).size_in_bytes // 6)
    assert 3 <= result.after.num_files <= 8
    assert unaffected_files < set(table.read().inputFiles())
    assert_rows(table.read(), table.read(1).collect())


def test_single_column_clustering_avoids_overlap_and_splits_hot_key(lake, orders):
    table = lake.table("test.orders")
    table.replace(orders)
    assert layout.cluster(table, ["customer"], min_files=8).after.num_files == 8
    ranges = file_ranges(table, "customer")
    assert all(prev[1] <= curr[0] for prev, curr in zip(ranges, ranges[1:]))
    assert max(row_count for *_, row_count in ranges) < 6000 / 5
    assert_rows(table.read(), orders.collect())


def test_two_column_clustering_enables_data_skipping_on_both_columns(lake, orders):
    table = lake.table("test.orders")
    table.replace(orders)
    num_files = layout.cluster(table, ["customer", "day"], min_files=32).after.num_files
    for column in ("customer", "day"):
        ranges = file_ranges(table, column)
        lookup_values = {row[column] for row in orders.dropna().collect()}
        files_scanned = [
            sum(low <= value <= high for low, high, _ in ranges)
            for value in lookup_values
        ]
        assert sum(files_scanned) / len(files_scanned) < 0.4 * num_files
    assert_rows(table.read(), orders.collect())
