"""Shop queries over the ``shop_customers``, ``shop_products`` and ``shop_orders`` datasets."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators.checks import QualityError
from tierline.operators.reshape import union_with_label
from tierline.plans.shop import quality, staging, star, warehouse
from tierline.sources.catalog import COLUMN_LISTING_SCHEMA, Database
from tierline.sources.lake import Lake
from tierline.sources.parquet import read_dataset
from tierline.sources.scratch import materialize
from tierline.steps import map_concurrently, run_concurrently


def read_staged(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the archived daily files for one staging table."""
    return read_dataset(
        spark,
        data_dir,
        f"shop_{staging.FEEDS[table_name].name}",
        staging.SCHEMAS[table_name],
    )


def read_all_staged(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the archived daily files as the three staging tables."""
    return {name: read_staged(spark, data_dir, name) for name in staging.FEEDS}


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store each day's customer dimension."""
    customers = star.build_dimension(read_staged(spark, data_dir, staging.CUSTOMERS))
    return warehouse.overwrite_days(Lake.scratch(spark), "dim_customers", customers)


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store each day's product dimension."""
    products = star.build_dimension(read_staged(spark, data_dir, staging.PRODUCTS))
    return warehouse.overwrite_days(Lake.scratch(spark), "dim_products", products)


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store each day's order facts."""
    facts = star.build_fact_orders(read_staged(spark, data_dir, staging.ORDERS))
    return warehouse.overwrite_days(Lake.scratch(spark), "fact_orders", facts)


def star_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's orders, units and USD amount by country and category."""
    return star.aggregate_revenue_by_country_and_category(
        star.build_star_schema(read_all_staged(spark, data_dir))
    )


def oversize_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings that exceed the warehouse column lengths and would fail a daily load."""
    return quality.oversize_values(read_all_staged(spark, data_dir))


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's null and duplicate primary keys."""
    return quality.find_primary_key_violations(
        star.build_star_schema(read_all_staged(spark, data_dir))
    )


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customer and product keys referenced by orders but missing from that day's dimensions."""
    star_schema = star.build_star_schema(read_all_staged(spark, data_dir))
    foreign_keys = star_schema.fact_orders.select(
        staging.FILE_DATE, *quality.DIMENSION_KEYS.values()
    )
    return quality.find_foreign_key_orphans(
        star_schema._replace(fact_orders=materialize(foreign_keys))
    )


def quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all days without enforcing constraints, then report each quality check's result."""
    lake = Lake.scratch(spark)
    staged = read_all_staged(spark, data_dir)
    star_tables = star.build_star_schema(staged)._asdict()
    run_concurrently(
        spark,
        lambda: staging.table(lake, staging.ORDERS).replace(staged[staging.ORDERS]),
        lambda: map_concurrently(
            spark,
            lambda name: warehouse.overwrite_days(lake, name, star_tables[name]),
            star_tables,
        ),
    )
    try:
        return quality.check_stored_tables(lake)
    except QualityError as error:
        return error.report


def catalog_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the staging database, rerun the setup, and list its columns and row counts."""
    database = Database.scratch(spark)
    staging.create_catalog_tables(database)
    staging.load_catalog_tables(database, read_all_staged(spark, data_dir))
    staging.create_catalog_tables(database)
    row_counts = {
        name: database.read(name).agg(F.count("*").alias("row_count"))
        for name in database.table_names()
    }
    return (
        database.list_columns()
        .filter(F.col("column_name") != staging.FILE_DATE)
        .join(union_with_label(row_counts, "table_name"), "table_name")
        .select(*COLUMN_LISTING_SCHEMA, "row_count")
    )
