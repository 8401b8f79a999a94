"""Column helpers for bucketing, lookups, range checks and exact arithmetic."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPARISON_DECIMAL_PLACES = 9


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false, so that filtering on its negation keeps the row."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_null(*column_names: str) -> Column:
    """Check whether any of the named columns is null."""
    return any_of(F.col(name).isNull() for name in column_names)


def first_match(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value of the first matching ``(condition, value)`` rule, or ``default``."""
    case_expr = None
    for condition, value in rules:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def lookup_value(
    value: Column, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up a value in a small static mapping by exact key match."""
    return first_match(
        ((value == key, result) for key, result in mapping.items()), default
    )


def bucketize(
    value: Column, lower_bounds: Mapping[str, Any], default: str | None = None
) -> Column:
    """Return the label of the bucket with the highest lower bound at or below ``value``.

    Null and unmatched values get ``default``.
    """
    labels_desc = sorted(lower_bounds, key=lower_bounds.get, reverse=True)
    return first_match(
        ((value >= lower_bounds[label], label) for label in labels_desc), default
    )


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark sorts NaN above every number and propagates it through sums."""
    return F.when(~F.isnan(value), value)


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp a value to an inclusive range, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def is_out_of_range(value: Column, low: float, high: float) -> Column:
    """Check whether a value is outside an inclusive range. Never true for null or NaN."""
    return (value < low) | ((value > high) & ~F.isnan(value))


def round_for_comparison(value: Column) -> Column:
    """Round off floating-point error, so that buckets and ranks don't depend on summation order."""
    return F.round(value, COMPARISON_DECIMAL_PLACES)


def mean_to_cents(amount: Column) -> Column:
    """Aggregate scale-2 decimals to their exact mean, rounded to cents with ties away from zero.

    ``round(avg(...), 2)`` would round twice, because ``avg`` keeps only six decimal places.
    """
    total_cents = (F.sum(amount) * 100).cast("decimal(30,0)")
    count = F.nullif(F.count(amount), F.lit(0))
    rounding_offset = F.when(total_cents < 0, -count).otherwise(count)
    return (
        F.call_function("div", total_cents * 2 + rounding_offset, count * 2).cast(
            "decimal(20,0)"
        )
        / 100
    )
