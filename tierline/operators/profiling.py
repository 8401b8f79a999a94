"""Data profiling for tables before they are cleaned."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tierline.functions.values import nan_to_null
from tierline.operators.dedup import DUPLICATE_COUNT_COL, deduplicate_with_counts
from tierline.operators.reshape import explode_records, union_by_name
from tierline.sources.columns import conform_to_schema, create_empty_df, quoted
from tierline.sources.records import from_records

PROFILE_SCHEMA = {
    "measure": "string",
    "column_name": "string",
    "item": "string",
    "value": "double",
}

_TYPE_CATEGORIES = {
    "integer": IntegralType,
    "fractional": FractionalType,
    "timestamp": (TimestampType, TimestampNTZType),
    "text": StringType,
}


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, so all missing values are null."""
    float_cols = (name for name, dtype in df.dtypes if dtype in ("float", "double"))
    return df.withColumns({name: nan_to_null(F.col(name)) for name in float_cols})


def null_mask(df: DataFrame, *keys: str) -> DataFrame:
    """Return the key columns and a ``<name>_missing`` flag for every other column."""
    non_key_cols = (name for name in df.columns if name not in keys)
    return without_nan(df).select(
        *keys, *(F.isnull(n).alias(f"{n}_missing") for n in non_key_cols)
    )


def column_types(df: DataFrame) -> DataFrame:
    """List each ``column_name`` with its ``data_type``."""
    metadata = {
        "column_name": df.columns,
        "data_type": [dtype for _, dtype in df.dtypes],
    }
    return from_records(df.sparkSession, metadata, dict.fromkeys(metadata, "string"))


def profile(
    df: DataFrame,
    categories: Sequence[str] = (),
    ranges: Sequence[str] = (),
    row_id: str | None = None,
) -> DataFrame:
    """Return a table's profile as ``PROFILE_SCHEMA`` rows, counting NaN as missing.

    The measures are ``rows``, ``columns``, ``duplicate_rows`` (occurrences after the first,
    ignoring ``row_id``), ``missing`` for every column, the ``frequency`` of each value of the
    ``categories`` columns, and ``min`` and ``max`` of the ``ranges`` columns.
    """
    df = without_nan(df)
    profile_dfs = [
        create_empty_df(df.sparkSession, PROFILE_SCHEMA),
        _compute_column_stats(df, ranges),
        _count_duplicate_rows(df.drop(row_id) if row_id else df),
    ]
    if categories:
        profile_dfs.append(_count_frequencies(df, categories))
    return conform_to_schema(union_by_name(profile_dfs), PROFILE_SCHEMA)


def _compute_column_stats(df: DataFrame, ranges: Sequence[str]) -> DataFrame:
    metrics: list[tuple[str, str | None, Column]] = [
        ("rows", None, F.count("*")),
        ("columns", None, F.lit(len(df.columns))),
        *(("missing", name, F.count("*") - F.count(name)) for name in df.columns),
        *(("min", name, F.min(name)) for name in ranges),
        *(("max", name, F.max(name)) for name in ranges),
    ]
    stats_df = df.agg(
        F.array(*(expr.cast("double") for *_, expr in metrics)).alias("values")
    )
    return stats_df.select(
        explode_records(
            {"measure": measure, "column_name": name, "value": F.col("values")[index]}
            for index, (measure, name, _) in enumerate(metrics)
        )
    )


def _count_duplicate_rows(df: DataFrame) -> DataFrame:
    duplicate_count = F.coalesce(F.sum(F.col(DUPLICATE_COUNT_COL) - 1), F.lit(0))
    return deduplicate_with_counts(df).agg(
        F.lit("duplicate_rows").alias("measure"), duplicate_count.alias("value")
    )


def _count_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    records = (
        {"column_name": name, "item": F.col(name).cast("string")} for name in columns
    )
    return (
        df.select(explode_records(records))
        .filter(F.col("item").isNotNull())
        .groupBy("column_name", "item")
        .agg(F.lit("frequency").alias("measure"), F.count("*").alias("value"))
    )


def summarise_columns(df: DataFrame) -> DataFrame:
    """Summarise each column in one pass: position, type category, counts and sum (if numeric)."""

    def summarise_field(position: int, field: StructField) -> dict:
        column = F.col(quoted(field.name))
        type_categories = (
            name
            for name, types in _TYPE_CATEGORIES.items()
            if isinstance(field.dataType, types)
        )
        total = F.lit(None)
        if isinstance(field.dataType, NumericType):
            total = F.coalesce(F.try_sum(column), F.sum(column.cast("double")))
        return {
            "column_name": field.name,
            "position": position,
            "kind": next(type_categories, field.dataType.typeName()),
            "row_count": F.count("*"),
            "null_count": F.count_if(column.isNull()),
            "total": total.cast("double"),
        }

    return df.agg(
        explode_records(starmap(summarise_field, enumerate(df.schema, start=1)))
    )
