"""Ride batch job: raw rides (bronze), flagged rides and weekly statistics (silver), top rides (gold)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tierline.plans.taxi import rides
from tierline.sources.delimited import create_csv_view
from tierline.sources.lake import Lake
from tierline.steps import run_concurrently

RAW_TABLE = "bronze.taxi_rides"
FLAGGED_TABLE = "silver.flagged_rides"
WEEKLY_TABLE = "silver.weekly_stats"
TOP_RIDES_TABLE = "gold.top_rides"
TABLES = (RAW_TABLE, FLAGGED_TABLE, WEEKLY_TABLE, TOP_RIDES_TABLE)

FILES_VIEW = "ride_files"


def query_ride_files(spark: SparkSession, path: str) -> DataFrame:
    """Select the valid rides from CSV files, which remain queryable as the ``ride_files`` view."""
    csv_view = create_csv_view(spark, FILES_VIEW, path, rides.RIDES_SCHEMA)
    return spark.sql(
        f"SELECT * FROM {{files}} WHERE {rides.VALID_RIDE_FILTER}", files=csv_view
    )


def build_tables(
    lake: Lake, valid_rides: DataFrame, table_names: Sequence[str] = TABLES
) -> DataFrame:
    """Overwrite all four tables, each from its stored upstream tables, and return the top rides."""
    raw_table, flagged_table, weekly_table, top_table = table_names
    raw = lake.publish(raw_table, valid_rides)
    flagged, weekly = run_concurrently(
        lake.spark,
        lambda: lake.publish(flagged_table, rides.flag_rides(raw)),
        lambda: lake.publish(weekly_table, rides.weekly_stats(raw)),
    )
    return lake.publish(top_table, rides.top_rides(flagged, weekly))


def run_ride_job(lake: Lake, path: str) -> DataFrame:
    """Run the job end to end from CSV files and return the top flagged rides."""
    return build_tables(lake, query_ride_files(lake.spark, path))
