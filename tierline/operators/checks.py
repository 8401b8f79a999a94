"""Data quality checks. Results are returned as DataFrames; only :func:`enforce_checks` raises."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.values import any_null, any_of
from tierline.operators.dedup import DUPLICATE_COUNT_COL, deduplicate_with_counts
from tierline.operators.reshape import explode_records, union_by_name

_MAX_REPORTED_FAILURES = 10


class QualityError(Exception):
    """Raised when checks fail. ``report`` contains all results, including passing checks."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


@dataclass(frozen=True)
class Check:
    """Bounds on the number of rows in a table that match a condition."""

    table_name: str
    check_name: str
    counted: Column
    at_least: int = 0
    at_most: int | None = None

    def passes(self, observed: Column) -> Column:
        """Return whether the observed count is within bounds."""
        meets_minimum = observed >= self.at_least
        return (
            meets_minimum
            if self.at_most is None
            else meets_minimum & (observed <= self.at_most)
        )


def min_rows(table_name: str, min_count: int = 1) -> Check:
    """Require a table to have at least ``min_count`` rows."""
    return Check(table_name, "min_rows", all_rows(), at_least=min_count)


def no_null_keys(table_name: str, *keys: str) -> Check:
    """Require that no row has a null in any of the key columns."""
    return Check(table_name, "null_keys", any_null(*keys), at_most=0)


def all_rows() -> Column:
    """Return a condition that matches every row."""
    return F.lit(True)


def count_rows(
    *requests: tuple[DataFrame, Mapping[str, Column]], by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows matching named conditions across tables, scanning each table once.

    Returns one column per condition and one row per ``by`` group found in any table, or exactly
    one row if ``by`` is empty. Counts are never null.
    """
    counts_df = union_by_name(
        df.groupBy(*by).agg(
            *(F.count_if(expr).alias(name) for name, expr in conditions.items())
        )
        for df, conditions in requests
    )
    columns = [name for _, conditions in requests for name in conditions]
    return counts_df.groupBy(*by).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns)
    )


def run_checks(
    tables: Mapping[str, DataFrame], checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Report ``table_name``, ``check_name``, ``observed`` and ``passed`` per check and group."""
    checks_by_alias = {f"_check_{index}": check for index, check in enumerate(checks)}
    conditions = defaultdict(dict)
    for alias, check in checks_by_alias.items():
        conditions[check.table_name][alias] = check.counted
    counts_df = count_rows(
        *((tables[name], exprs) for name, exprs in conditions.items()), by=by
    )
    results = (
        {
            "table_name": check.table_name,
            "check_name": check.check_name,
            "observed": F.col(alias),
            "passed": check.passes(F.col(alias)),
        }
        for alias, check in checks_by_alias.items()
    )
    return counts_df.select(*by, explode_records(results))


def enforce_checks(report: DataFrame) -> DataFrame:
    """Raise ``QualityError`` if any check failed; otherwise return the report unchanged."""
    failures = (
        report.filter(~F.col("passed")).drop("passed").take(_MAX_REPORTED_FAILURES)
    )
    if failures:
        lines = (
            ", ".join(f"{k}={v}" for k, v in row.asDict().items()) for row in failures
        )
        raise QualityError("failed checks include:\n" + "\n".join(lines), report)
    return report


def find_key_violations(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Return a column's primary key violations: null or duplicate values."""
    counts_df = df.groupBy(*by, F.col(key).alias("key_value")).agg(
        F.count("*").alias("row_count")
    )
    return counts_df.filter(F.col("key_value").isNull() | (F.col("row_count") > 1))


def audit_key(df: DataFrame, key: str) -> DataFrame:
    """Return null and duplicate keys with total (``cnt``) and distinct (``versions``) row counts."""
    return (
        deduplicate_with_counts(df)
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.sum(DUPLICATE_COUNT_COL).alias("cnt"), F.count("*").alias("versions"))
        .filter(F.col("key_value").isNull() | (F.col("cnt") > 1))
    )


def find_orphan_keys(
    fact_df: DataFrame, dimension_df: DataFrame, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return non-null foreign keys missing from the dimension, with their ``fact_rows`` counts.

    Both sides are reduced to one row per key before the join, so hot keys cause no skew.
    """
    join_keys = [*by, key]
    counts_df = (
        fact_df.filter(F.col(key).isNotNull())
        .groupBy(*join_keys)
        .agg(F.count("*").alias("fact_rows"))
    )
    orphans_df = counts_df.join(
        dimension_df.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return orphans_df.withColumnRenamed(key, "key_value")


def is_oversize(df: DataFrame, max_lengths: Mapping[str, int]) -> Column:
    """Return whether any value in a row exceeds its column's maximum length, in code points."""
    return any_of(
        F.length(name) > max_lengths[name] for name in df.columns if name in max_lengths
    )


def find_oversize_values(
    df: DataFrame, max_lengths: Mapping[str, int], by: Sequence[str] = ()
) -> DataFrame:
    """Report the ``row_count`` and ``max_length`` of values over each column's length limit."""
    length_records = (
        {"column_name": name, "length": F.length(name), "width": max_lengths[name]}
        for name in df.columns
        if name in max_lengths
    )
    return (
        df.filter(is_oversize(df, max_lengths))
        .select(*by, explode_records(length_records))
        .filter(F.col("length") > F.col("width"))
        .groupBy(*by, "column_name")
        .agg(F.count("*").alias("row_count"), F.max("length").alias("max_length"))
    )
