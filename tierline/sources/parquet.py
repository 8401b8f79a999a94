"""Read, write and partition plain Parquet datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tierline.sources.columns import Columns, to_ddl, quoted

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_LOW_PARTITION_THRESHOLD = 8

_ESCAPE_PREFIX = "~"
# Spark reads empty strings and NULL_PARTITION back as null, and cannot list a folder whose name
# has an unmatched closing brace.
_UNSAFE_PARTITION_REGEX = rf"^\z|^{NULL_PARTITION}\z|[}}]|^{_ESCAPE_PREFIX}"


def read_dataset(
    spark: SparkSession, data_dir: str, name: str, schema: Columns
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with a declared schema."""
    return spark.read.schema(to_ddl(schema)).parquet(f"{data_dir}/{name}.parquet")


def write_new_folder(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Write to a folder that must not exist yet and return the row count observed on write."""
    observation = Observation()
    observed_df = escape_partitions(df, partition_by).observe(
        observation, F.count("*").alias("rows")
    )
    observed_df.write.partitionBy(*partition_by).parquet(path)
    return observation.get["rows"]


def rebalance_partitions(
    df: DataFrame, partition_by: Sequence[str], partition_count: int | None = None
) -> DataFrame:
    """Rebalance rows by the partition columns before a write to avoid small files.

    Unlike ``repartition``, rebalancing splits a skewed partition across tasks. It is skipped when
    the partition count is known to be low, as one file per task and partition is then cheaper
    than a shuffle.
    """
    if partition_count is not None and partition_count <= _LOW_PARTITION_THRESHOLD:
        return df
    return df.hint("rebalance", *partition_by)


def escape_partitions(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Escape string partition values that are unsafe in folder names, such as the empty string."""

    def escape_value(value: Column) -> Column:
        encoded = F.concat(F.lit(_ESCAPE_PREFIX), F.url_encode(value))
        return F.when(value.rlike(_UNSAFE_PARTITION_REGEX), encoded).otherwise(value)

    escaped_cols = {
        name: escape_value(F.col(name))
        for name in partition_by
        if (name, "string") in df.dtypes
    }
    return df.withColumns(escaped_cols) if escaped_cols else df


def unescape_partitions(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Undo :func:`escape_partitions`. Filters on the result still prune partitions."""
    string_cols = (name for name in partition_by if (name, "string") in df.dtypes)
    unescaped_cols = {name: F.expr(build_unescape_sql(name)) for name in string_cols}
    return df.withColumns(unescaped_cols) if unescaped_cols else df


def build_unescape_sql(name: str) -> str:
    """Build the SQL expression that unescapes a string partition column."""
    value = quoted(name)
    decoded = f"url_decode(substr({value}, {len(_ESCAPE_PREFIX) + 1}))"
    return f"if(startswith({value}, '{_ESCAPE_PREFIX}'), {decoded}, {value})"
