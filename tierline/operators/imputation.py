"""Missing value imputation using the median, mean or mode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.operators.joins import join_per_key
from tierline.operators.quantiles import approximate_quantiles, exact_quantiles
from tierline.operators.reshape import explode_records, union_by_name


def impute_by_group(
    df: DataFrame,
    by: str,
    medians: Sequence[str] = (),
    means: Sequence[str] = (),
    exact: bool = True,
) -> DataFrame:
    """Fill nulls with the median or mean of the row's group.

    Non-null values are preserved. Nulls remain if the group key is null or the group has no
    non-null values. ``exact=False`` uses approximate medians to avoid sorting the distinct values.
    """
    keyed_df = df.filter(F.col(by).isNotNull())
    stats_dfs = []
    if medians:
        quantile_fn = exact_quantiles if exact else approximate_quantiles
        medians_df = quantile_fn(keyed_df, medians, 0.5, [by])
        stats_dfs.append(
            medians_df.select(by, "column_name", F.col("quantile").alias("fill"))
        )
    if means:
        means_df = keyed_df.groupBy(by).agg(
            *(F.avg(name).alias(name) for name in means)
        )
        mean_records = ({"column_name": name, "fill": F.col(name)} for name in means)
        stats_dfs.append(means_df.select(by, explode_records(mean_records)))
    if not stats_dfs:
        return df

    fill_cols = {name: f"_fill_{name}" for name in (*medians, *means)}
    fill_values_df = (
        union_by_name(stats_dfs)
        .groupBy(by)
        .agg(
            *(
                F.max(F.when(F.col("column_name") == name, F.col("fill"))).alias(
                    fill_col
                )
                for name, fill_col in fill_cols.items()
            )
        )
    )
    imputed_cols = {
        name: F.coalesce(name, fill_col) for name, fill_col in fill_cols.items()
    }
    return (
        join_per_key(df, fill_values_df, [by])
        .withColumns(imputed_cols)
        .select(*df.columns)
    )


def impute_with_mode(df: DataFrame, column: str) -> DataFrame:
    """Fill nulls with the column's most frequent value, choosing the smallest on a tie."""
    counts_df = df.filter(F.col(column).isNotNull()).groupBy(column).count()
    mode_df = counts_df.orderBy(F.desc("count"), column).limit(1).select(column)
    return df.withColumn(column, F.coalesce(F.col(column), mode_df.scalar()))
