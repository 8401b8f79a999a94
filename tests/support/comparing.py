"""Helpers for comparing Spark results with expected rows and DuckDB reference queries."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(data_dir: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the Parquet datasets in data_dir and return (Spark dtypes, rows)."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            source = f"{path}/*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        result = conn.sql(query)
        spark_types = (
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        )
        return list(zip(result.columns, spark_types)), result.fetchall()


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query and return only its rows."""
    return run_sql(data_dir, query)[1]


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query."""
    expected_dtypes, expected_rows = run_sql(data_dir, query)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_rows(df, expected_rows)


def assert_rows(
    result: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, allowing for floating-point summation error."""
    actual = result.collect() if isinstance(result, DataFrame) else result
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values into a list, preserving row order."""
    return [row[column] for row in df.collect()]


def _row_sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted
