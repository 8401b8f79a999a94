"""Joins that handle skewed or null keys."""

from __future__ import annotations

import json
from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tierline.functions.values import all_of
from tierline.sources.scratch import Lookup

# Keys with fewer rows than this fit easily in one task, regardless of their share of the data.
MIN_HOT_KEY_ROWS = 200

_SALT_COL = "_salt"


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the key columns from the left side."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def salt(num_buckets: Column | int) -> Column:
    """Return a retry-stable salt bucket. Hashing the partition ID also spreads duplicate rows."""
    row_hash = F.xxhash64(F.spark_partition_id(), F.struct("*").cast("string"))
    return F.pmod(row_hash, F.lit(num_buckets)).cast("int")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_equal: bool = False,
) -> DataFrame:
    """Run a left or inner shuffle join, salting the hot keys of ``df`` to avoid skew.

    The keys of ``df`` are counted first. Any key with more than one task's share of rows is split
    across salt buckets, and its rows in ``lookup_df`` are replicated to each bucket.
    No session config is required. Join keys must have the same types on both sides.
    """
    key_hash = F.xxhash64(*keys)
    split_counts = _count_hot_key_splits(df, key_hash)
    if split_counts:
        split_map = F.from_json(F.lit(json.dumps(split_counts)), "map<string, int>")
        num_buckets = F.when(
            key_hash.isin(*split_counts), split_map[key_hash.cast("string")]
        ).otherwise(1)
        df = df.withColumn(
            _SALT_COL, F.when(num_buckets > 1, salt(num_buckets)).otherwise(0)
        )
        lookup_df = lookup_df.withColumn(
            _SALT_COL, F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        keys = [*keys, _SALT_COL]
    return _join(df, lookup_df, keys, how, nulls_equal).drop(_SALT_COL)


def join_lookup(
    df: DataFrame,
    lookup: Lookup,
    keys: Sequence[str],
    how: str = "left",
    nulls_equal: bool = False,
) -> DataFrame:
    """Left or inner join a lookup, using a broadcast join if it is small or else a salted join."""
    if lookup.is_small:
        return _join(df, lookup.for_join(), keys, how, nulls_equal)
    return salted_join(df, lookup.rows, keys, how, nulls_equal)


def join_per_key(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join a table with one row per key, such as group statistics, onto ``df``.

    Rows with a null or unmatched key get nulls. ``lookup_df`` is sized first and broadcast if
    small, so ``df`` is only shuffled when key cardinality is very high.
    """
    value_cols = [name for name in lookup_df.columns if name not in keys]
    return join_lookup(df, Lookup.of(lookup_df), keys).select(*df.columns, *value_cols)


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, nulls_equal: bool
) -> DataFrame:
    if nulls_equal:
        return null_safe_join(left, right, keys, how)
    return left.join(right, list(keys), how)


def _count_hot_key_splits(df: DataFrame, key: Column) -> dict[int, int]:
    """Return the salt bucket count per hot key. There are fewer hot keys than shuffle partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    observation = Observation()
    counts_df = (
        df.groupBy(key.alias("key"))
        .count()
        .observe(observation, F.sum("count").alias("rows"))
    )
    top_keys = counts_df.orderBy(F.desc("count")).limit(num_partitions).collect()
    split_counts = {
        key: ceil(count * num_partitions / observation.get["rows"])
        for key, count in top_keys
        if count >= MIN_HOT_KEY_ROWS
    }
    return {
        key: num_splits for key, num_splits in split_counts.items() if num_splits > 1
    }
