"""Ride transformations shared by the batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.times import week_start
from tierline.functions.values import first_match, mean_to_cents
from tierline.operators.ordering import top_rows, top_rows_per_group

RIDES_SCHEMA = {
    "id": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "fare_amount": "decimal(10,2)",
    "trip_distance": "decimal(10,2)",
    "passenger_count": "int",
    "pickup_longitude": "double",
    "pickup_latitude": "double",
}
WEEKLY_METRICS = ("avg_fare", "avg_distance", "passengers", "total_rides")

VALID_RIDE_FILTER = "trip_distance > 0"
MAX_FARE_PER_MILE = 6
TOP_RIDES_LIMIT = 3


def filter_valid_rides(rides: DataFrame) -> DataFrame:
    """Keep the rides with a positive trip distance; the others are meter errors."""
    return rides.filter(VALID_RIDE_FILTER)


def flag_rides(
    rides: DataFrame, max_fare_per_mile: int = MAX_FARE_PER_MILE
) -> DataFrame:
    """Keep rides with an excessive fare per mile or zero passengers; add ``week`` and ``flag_reason``."""
    is_high_fare = F.col("fare_amount") > F.col("trip_distance") * max_fare_per_mile
    has_no_passengers = F.col("passenger_count") == 0
    reason = first_match(
        [(is_high_fare, "High Fare"), (has_no_passengers, "Invalid Passenger Count")]
    )
    return rides.filter(is_high_fare | has_no_passengers).select(
        *RIDES_SCHEMA, _pickup_week(), reason.alias("flag_reason")
    )


def weekly_stats(rides: DataFrame) -> DataFrame:
    """Compute average fare and distance, and total passengers and rides, per week starting Monday."""
    return rides.groupBy(_pickup_week()).agg(
        mean_to_cents(F.col("fare_amount")).cast("decimal(10,2)").alias("avg_fare"),
        mean_to_cents(F.col("trip_distance"))
        .cast("decimal(10,2)")
        .alias("avg_distance"),
        F.sum("passenger_count").alias("passengers"),
        F.count("*").alias("total_rides"),
    )


def top_rides(
    flagged: DataFrame, weekly: DataFrame, limit: int = TOP_RIDES_LIMIT
) -> DataFrame:
    """Select the top flagged rides by fare, then join only those rows to the weekly statistics."""
    top_rides = top_rows(flagged, _fare_desc_order(), limit)
    return top_rides.join(weekly, "week", "left").select(
        "position",
        "id",
        "week",
        "fare_amount",
        "trip_distance",
        "passenger_count",
        "pickup_longitude",
        "pickup_latitude",
        *WEEKLY_METRICS,
    )


def get_weekly_top_rides(
    flagged: DataFrame, weekly: DataFrame, limit: int = TOP_RIDES_LIMIT
) -> DataFrame:
    """Return each week's top flagged rides by fare, joined with that week's statistics."""
    top_rides = top_rows_per_group(flagged, ["week"], _fare_desc_order(), limit)
    return top_rides.join(weekly, "week").select(
        "week",
        "position",
        "id",
        "pickup_datetime",
        "fare_amount",
        "trip_distance",
        "passenger_count",
        "flag_reason",
        *WEEKLY_METRICS,
    )


def _pickup_week() -> Column:
    return week_start(F.col("pickup_datetime")).alias("week")


def _fare_desc_order() -> list[Column]:
    tie_breakers = (
        F.asc_nulls_last(name) for name in RIDES_SCHEMA if name != "fare_amount"
    )
    return [F.desc_nulls_last("fare_amount"), *tie_breakers]
