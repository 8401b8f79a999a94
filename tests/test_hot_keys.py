"""Data skew tests: above the size thresholds, a key with a third of all rows is split across tasks."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support.comparing import values
from tierline.operators import bands, ordering
from tierline.operators.joins import join_per_key
from tierline.plans.shop import star
from tierline.sources import scratch
from tierline.sources.parquet import rebalance_partitions
from tierline.sources.table import FILE_COLUMN

ROW_COUNT = 60_000


@pytest.fixture
def skewed(spark, configure, monkeypatch):
    """Return a DataFrame with a hot key, scaling the session's size thresholds down to match."""
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "8k")
    # Joins must handle skew themselves, regardless of the caller's session configuration.
    configure("spark.sql.adaptive.skewJoin.enabled", False)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    monkeypatch.setattr(scratch, "BROADCAST_MAX_ROWS", 100)
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    return spark.range(0, ROW_COUNT, numPartitions=8).select(
        key, F.xxhash64("id").alias("x")
    )


def max_partition_rows(df):
    return max(
        Counter(values(df.withColumn("task", F.spark_partition_id()), "task")).values()
    )


def test_skewed_partition_is_written_by_multiple_tasks(lake, skewed):
    table = lake.table("test.rows", partition_by=["part"])
    table.replace(
        rebalance_partitions(skewed.withColumn("part", F.col("key") % 20), ["part"])
    )
    assert (
        max(values(table.located().groupBy(FILE_COLUMN).count(), "count"))
        < ROW_COUNT / 10
    )


def test_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(skewed):
    joined_df = join_per_key(skewed, skewed.groupBy("key").count(), ["key"])
    assert max_partition_rows(joined_df) < ROW_COUNT / 10
    assert Counter(values(joined_df, "count")) == {
        ROW_COUNT // 3: ROW_COUNT // 3,
        1: ROW_COUNT * 2 // 3,
    }


def test_dimension_joins_split_hot_customer_and_product_keys(skewed):
    placeholder_columns = [
        "file_date",
        "email",
        "country",
        "product_name",
        "category",
        *star.FACT_COLUMNS,
    ]
    id_columns = {
        "customer_id": F.col("key"),
        "product_id": F.col("key"),
        "order_id": F.col("x"),
    }
    fact_df = skewed.withColumns(
        dict.fromkeys(placeholder_columns, F.lit("any")) | id_columns
    )
    dimension_df = fact_df.dropDuplicates(["key"])
    joined_df = star.join_order_dimensions(
        star.StarSchema(dimension_df, dimension_df, fact_df)
    )
    assert (
        max_partition_rows(joined_df) < ROW_COUNT / 10
        and joined_df.count() == ROW_COUNT
    )


@pytest.mark.parametrize("rank_rows", [ordering.rank_rows, bands.rank_in_bands])
def test_ranking_splits_skewed_score_across_tasks(skewed, rank_rows):
    ranked_df = rank_rows(skewed, F.col("key"), {"rank": []})
    assert max_partition_rows(ranked_df) < ROW_COUNT / 10
    assert set(values(ranked_df.filter("key = 0"), "rank")) == {ROW_COUNT * 2 // 3 + 1}
