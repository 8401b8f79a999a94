"""Helpers to union DataFrames and unpivot columns into rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[Any, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, adding each one's mapping key as a leading ``label_col`` column."""
    return union_by_name(
        df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """In a ``select``, emit one row per record. Values are columns or literals."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return F.inline(F.array(*structs))


def tag_matches(
    df: DataFrame, conditions: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Return each row once per named condition that it meets, in a single pass."""
    tags = F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    return df.select(F.explode(tags).alias(label_col), "*").filter(
        F.col(label_col).isNotNull()
    )
