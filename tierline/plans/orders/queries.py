"""Orders table queries over the ``web_orders`` dataset."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators import layout
from tierline.operators.changes import diff_versions
from tierline.operators.reshape import union_with_label
from tierline.plans.orders import enrichment, lifecycle
from tierline.sources.catalog import Database
from tierline.sources.lake import Lake
from tierline.sources.parquet import read_dataset
from tierline.sources.table import FILE_COLUMN, FOLDER_COLUMN, Table

# The (country, order date) filter for each predefined lookup.
LOOKUPS = {
    "country": ("IN", None),
    "day": (None, date(2024, 1, 15)),
    "country_day": ("US", date(2024, 1, 20)),
}

# Minimum file counts, so that lookups can skip most files even in a small table.
MIN_FILES_ONE_COLUMN = 8
MIN_FILES_TWO_COLUMNS = 48


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``web_orders`` dataset and add ``order_date``."""
    return lifecycle.with_order_date(
        read_dataset(spark, data_dir, "web_orders", lifecycle.ORDER_SCHEMA)
    )


def with_file_names(table: Table) -> DataFrame:
    """Read a table with a ``file_name`` column identifying each row's data file."""
    return (
        table.located().drop(FOLDER_COLUMN).withColumnRenamed(FILE_COLUMN, "file_name")
    )


def _create_partitioned_table(spark: SparkSession, data_dir: str) -> Table:
    return lifecycle.store_orders(Lake.scratch(spark), read_orders(spark, data_dir))


def _create_unpartitioned_table(spark: SparkSession, data_dir: str) -> Table:
    table = Lake.scratch(spark).table(lifecycle.UNPARTITIONED_TABLE)
    table.replace(read_orders(spark, data_dir))
    return table


def _store_in_catalog(
    spark: SparkSession, data_dir: str, *partition_by: str
) -> Database:
    database = Database.scratch(spark)
    database.replace("orders", read_orders(spark, data_dir), partition_by)
    return database


def update_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark created orders paid, cancel orders within an amount range, and return all rows."""
    table = _create_partitioned_table(spark, data_dir)
    lifecycle.mark_paid(table)
    lifecycle.cancel_by_amount(table)
    return table.read()


def delete_small(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete stored orders below the minimum amount and return the remaining rows."""
    table = _create_partitioned_table(spark, data_dir)
    lifecycle.delete_below_minimum(table)
    return table.read()


def schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the orders again with two new columns, and read old and new rows together."""
    table = _create_partitioned_table(spark, data_dir)
    lifecycle.append_enriched(table, table.read())
    return table.read()


def payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a pseudorandom payment method to each order."""
    method = enrichment.payment_method().alias("payment_method")
    return read_orders(spark, data_dir).select("order_id", "status", "amount", method)


def time_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lifecycle, then summarise each table version by order status."""
    table = lifecycle.run_lifecycle(Lake.scratch(spark), read_orders(spark, data_dir))
    return lifecycle.summarise_status_by_version(table)


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lifecycle and return the table's version history."""
    return lifecycle.run_lifecycle(
        Lake.scratch(spark), read_orders(spark, data_dir)
    ).history()


def version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark created orders paid and return each changed row before and after the update."""
    table = _create_partitioned_table(spark, data_dir)
    new_version = lifecycle.mark_paid(table).version
    return diff_versions(table, new_version - 1, new_version)


def partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write orders to a partitioned catalog table and return counts and totals per partition."""
    database = _store_in_catalog(spark, data_dir, *lifecycle.PARTITION_BY)
    return lifecycle.summarise_partitions(database.read("orders"))


def partition_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write orders to a catalog table and list its partitions without scanning data files."""
    return _store_in_catalog(spark, data_dir, *lifecycle.PARTITION_BY).list_partitions(
        "orders"
    )


def country_partitions(
    spark: SparkSession, data_dir: str, country: str = "UK"
) -> DataFrame:
    """Return daily order counts and totals for one country, scanning only its partitions."""
    return lifecycle.summarise_partitions(
        lifecycle.look_up_orders(
            _create_partitioned_table(spark, data_dir).read(), country
        )
    )


def partition_lookups(
    spark: SparkSession,
    data_dir: str,
    lookups: Mapping[str, tuple[str | None, date | None]] = LOOKUPS,
) -> DataFrame:
    """Look up stored orders by country, by order date and by both."""
    orders = _create_partitioned_table(spark, data_dir).read()
    results = {
        name: lifecycle.look_up_orders(orders, *filters)
        for name, filters in lookups.items()
    }
    return union_with_label(results, "lookup")


def file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write partitioned and unpartitioned orders tables and compare their file statistics."""
    tables = {
        "partitioned": _create_partitioned_table(spark, data_dir),
        "unpartitioned": _create_unpartitioned_table(spark, data_dir),
    }
    return union_with_label(
        {name: layout.describe(tables[name]) for name in tables}, "layout"
    )


def cluster_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stored orders by customer and return them with their new file names."""
    table = _create_unpartitioned_table(spark, data_dir)
    layout.cluster(table, ["customer_id"], min_files=MIN_FILES_ONE_COLUMN)
    return with_file_names(table)


def cluster_two_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stored orders by customer and date and return them with their new file names."""
    table = _create_unpartitioned_table(spark, data_dir)
    layout.cluster(
        table, ["customer_id", "order_date"], min_files=MIN_FILES_TWO_COLUMNS
    )
    return with_file_names(table)


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write orders to a catalog table, then compute and return its column statistics."""
    database = _store_in_catalog(spark, data_dir)
    database.analyze("orders")
    is_timestamp = F.col("data_type").startswith("timestamp")
    truncated_bounds = {
        name: F.when(is_timestamp, F.substring_index(name, ".", 1)).otherwise(
            F.col(name)
        )
        for name in ("min_value", "max_value")
    }
    return (
        database.column_statistics("orders")
        .withColumns(truncated_bounds)
        .drop("data_type")
    )
