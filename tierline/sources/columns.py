"""Helpers for schemas declared as ordered mappings from column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

Columns = Mapping[str, str]


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Columns) -> str:
    """Convert a schema to a DDL string for readers and ``CREATE TABLE``."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def require_columns(
    actual: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise :class:`MissingColumnsError` if ``source`` is missing any required column."""
    actual_names = set(actual)
    missing = [name for name in required if name not in actual_names]
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: Columns) -> DataFrame:
    """Select columns by name in schema order and cast them to their declared types."""
    require_columns(df.columns, schema, "the input")
    return df.selectExpr(
        *(f"CAST(`{name}` AS {data_type})" for name, data_type in schema.items())
    )


def create_empty_df(spark: SparkSession, schema: Columns) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    null_exprs = ", ".join(
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    )
    return spark.sql(f"SELECT {null_exprs} LIMIT 0")
