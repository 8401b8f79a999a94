"""Monitoring queries over the ``run_logs`` dataset, plus a catalog inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.plans.education import cleaning
from tierline.plans.education.queries import read_records
from tierline.plans.monitoring import reports
from tierline.plans.retail import bronze
from tierline.plans.retail.queries import read_products, read_sales, read_stores
from tierline.plans.taxi import rides, tables
from tierline.plans.taxi.queries import read_raw_rides
from tierline.sources.catalog import build_inventory
from tierline.sources.lake import Lake
from tierline.sources.parquet import read_dataset
from tierline.sources.run_log import LOG_ENTRY_SCHEMA
from tierline.steps import run_concurrently

DATABASES = ("bronze", "silver", "education", "taxi")
CLEANED_ENROLLMENT_TABLE = "education.cleaned_school_enrollment"
RIDE_TABLES = (
    "taxi.taxi_raw_records",
    "taxi.flagged_rides",
    "taxi.weekly_stats",
    "taxi.top_3",
)


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived run log."""
    return read_dataset(spark, data_dir, "run_logs", LOG_ENTRY_SCHEMA)


def run_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log entries with overall and per-table row numbers, starting from the latest."""
    return reports.number_runs(read_log(spark, data_dir))


def table_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tables are stale or failing."""
    return reports.compute_table_health(read_log(spark, data_dir))


def catalog_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish retail, education and taxi tables and return the resulting catalog inventory."""
    lake = Lake.scratch(spark, in_catalog=True)
    databases = [lake.database(name) for name in DATABASES]
    for database in databases:
        database.create()
    run_concurrently(
        spark,
        lambda: lake.publish(bronze.SALES_TABLE, read_sales(spark, data_dir)),
        lambda: lake.publish(bronze.PRODUCTS_TABLE, read_products(spark, data_dir)),
        lambda: lake.publish(bronze.STORES_TABLE, read_stores(spark, data_dir)),
        lambda: lake.publish(
            CLEANED_ENROLLMENT_TABLE, cleaning.clean(read_records(spark, data_dir))
        ),
        lambda: tables.build_tables(
            lake, rides.filter_valid_rides(read_raw_rides(spark, data_dir)), RIDE_TABLES
        ),
    )
    inventory_df = build_inventory(
        spark, "|".join(database.name for database in databases)
    )
    unprefixed_name = F.substr("database_name", F.lit(len(lake.catalog_prefix) + 1))
    return inventory_df.withColumn("database_name", unprefixed_name)
