"""Ride queries over the ``taxi_rides`` dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline.plans.taxi import rides, tables, validation
from tierline.sources.lake import Lake
from tierline.sources.parquet import read_dataset


def read_raw_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all ride records, unfiltered."""
    return read_dataset(spark, data_dir, "taxi_rides", rides.RIDES_SCHEMA)


def read_valid_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rides with a positive trip distance, the input to all ride queries."""
    return rides.filter_valid_rides(read_raw_rides(spark, data_dir))


def flagged_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the rides with an excessive fare per mile or zero passengers."""
    flagged = rides.flag_rides(read_valid_rides(spark, data_dir))
    return Lake.scratch(spark).publish(tables.FLAGGED_TABLE, flagged)


def weekly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the weekly averages and totals, and return them ordered by week."""
    weekly = rides.weekly_stats(read_valid_rides(spark, data_dir))
    return Lake.scratch(spark).publish(tables.WEEKLY_TABLE, weekly).orderBy("week")


def weekly_top_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each week's top three flagged rides by fare, joined with that week's statistics."""
    valid_rides = read_valid_rides(spark, data_dir)
    return rides.get_weekly_top_rides(
        rides.flag_rides(valid_rides), rides.weekly_stats(valid_rides)
    )


def threshold_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the rides that exceed the distance or fare outlier threshold."""
    return validation.find_threshold_outliers(read_valid_rides(spark, data_dir))


def outside_service_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rides picked up outside the service area."""
    return validation.find_rides_outside_service_area(read_valid_rides(spark, data_dir))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four ride tables and return a single-row report of validation counts."""
    lake = Lake.scratch(spark)
    tables.build_tables(lake, read_valid_rides(spark, data_dir))
    return validation.build_validation_report(lake)
