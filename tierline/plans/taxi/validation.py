"""Data quality checks for the ride tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.values import any_null, any_of, is_out_of_range, lookup_value
from tierline.operators.checks import count_rows, all_rows
from tierline.operators.ordering import rank_rows
from tierline.operators.reshape import tag_matches
from tierline.plans.taxi import tables
from tierline.plans.taxi.rides import RIDES_SCHEMA
from tierline.sources.lake import Lake

# Maps each rule name to (column, threshold). Values above the threshold are outliers.
OUTLIER_RULES = {"long_trip": ("trip_distance", 9), "high_fare": ("fare_amount", 30)}

# The service area's bounding box in degrees. Bounds are inclusive.
SERVICE_AREA = {"pickup_latitude": (40, 42), "pickup_longitude": (-75, -72)}

_NULL_COUNT_COLUMNS = {
    "null_id": "id",
    "null_pickup": "pickup_datetime",
    "null_fare": "fare_amount",
    "null_distance": "trip_distance",
    "null_passengers": "passenger_count",
}


def find_threshold_outliers(rides: DataFrame) -> DataFrame:
    """Return one row per ride and violated outlier rule, ranked by descending value within each rule."""
    outlier_conditions = _build_outlier_conditions()
    outliers = tag_matches(
        rides.filter(any_of(outlier_conditions.values())),
        outlier_conditions,
        "rule_name",
    )
    measures = {rule: F.col(column) for rule, (column, _) in OUTLIER_RULES.items()}
    outlier_value = lookup_value(F.col("rule_name"), measures)
    ranked = rank_rows(outliers, outlier_value, {"outlier_rank": ["rule_name"]})
    return ranked.select("rule_name", "outlier_rank", *RIDES_SCHEMA)


def find_rides_outside_service_area(rides: DataFrame) -> DataFrame:
    """List the rides picked up outside the service area. A missing coordinate is not a violation."""
    return rides.filter(_is_outside_service_area())


def find_rides_missing_weekly_stats(top_rides: DataFrame) -> DataFrame:
    """List the top rides whose weekly average fare or distance is null."""
    return top_rides.filter(_is_missing_weekly_stats())


def build_validation_report(lake: Lake) -> DataFrame:
    """Report row, null and anomaly counts for the four stored tables, which must all exist."""
    raw, flagged, weekly, top_rides = map(
        lake.read,
        (
            tables.RAW_TABLE,
            tables.FLAGGED_TABLE,
            tables.WEEKLY_TABLE,
            tables.TOP_RIDES_TABLE,
        ),
    )
    outlier_conditions = _build_outlier_conditions()
    anomaly_conditions = {
        **{metric: any_null(column) for metric, column in _NULL_COUNT_COLUMNS.items()},
        "long_trips": outlier_conditions["long_trip"],
        "high_fares": outlier_conditions["high_fare"],
        "outside_area": _is_outside_service_area(),
    }
    counts = count_rows(
        (raw, {"bronze_count": all_rows(), **anomaly_conditions}),
        (flagged, {"flagged_count": all_rows()}),
        (weekly, {"weekly_rows": all_rows()}),
        (
            top_rides,
            {"gold_rows": all_rows(), "gold_unmatched": _is_missing_weekly_stats()},
        ),
    )
    return counts.select(
        *(name for name in counts.columns if name not in anomaly_conditions),
        *anomaly_conditions,
    )


def _build_outlier_conditions() -> dict[str, Column]:
    return {
        rule: F.col(column) > threshold
        for rule, (column, threshold) in OUTLIER_RULES.items()
    }


def _is_outside_service_area() -> Column:
    return any_of(
        is_out_of_range(F.col(column), *bounds)
        for column, bounds in SERVICE_AREA.items()
    )


def _is_missing_weekly_stats() -> Column:
    return any_null("avg_fare", "avg_distance")
