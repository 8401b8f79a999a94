"""Retail queries over the ``retail_sales``, ``retail_products`` and ``retail_stores`` datasets."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.times import timestamp_ntz_literal
from tierline.operators.checks import audit_key
from tierline.operators.reshape import union_by_name, union_with_label
from tierline.plans.retail import audits, bronze, gold, incremental, replay, silver
from tierline.sources.lake import Lake
from tierline.sources.parquet import read_dataset

# USD per currency unit, for exchange rates that arrived after the sales that need them.
LATE_EXCHANGE_RATES = {"GBP": Decimal("1.25")}


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived deliveries as bronze sales, using arrival time as the ingestion time."""
    schema = {**bronze.SALES_SCHEMA, "arrived_at": "timestamp_ntz"}
    sales = read_dataset(spark, data_dir, "retail_sales", schema)
    return sales.withColumnRenamed("arrived_at", bronze.INGESTED_AT)


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw products dataset."""
    return read_dataset(spark, data_dir, "retail_products", bronze.PRODUCTS_SCHEMA)


def read_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw stores dataset."""
    return read_dataset(spark, data_dir, "retail_stores", bronze.STORES_SCHEMA)


def _publish_report(
    spark: SparkSession,
    data_dir: str,
    report: gold.Report,
    dimension: DataFrame | None = None,
) -> DataFrame:
    sales = silver.get_valid_sales(read_sales(spark, data_dir))
    return Lake.scratch(spark).publish(
        report.table_name, report.compute(sales, dimension)
    )


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver sales and the quarantine; return each transaction's latest row if it is valid."""
    lake = Lake.scratch(spark)
    silver.rebuild_sales(lake, read_sales(spark, data_dir))
    return lake.read(silver.SALES_TABLE).select(*silver.SALES)


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the quarantine table from transactions whose latest row is invalid."""
    deduplicated = silver.deduplicate_sales(read_sales(spark, data_dir))
    return silver.rebuild_quarantine(Lake.scratch(spark), deduplicated).select(
        *silver.SALES
    )


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined sales by delivery and reason, for follow-up with the data provider."""
    return audits.count_quarantine_reasons(sales_quarantine(spark, data_dir))


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver products, with one row per product ID."""
    products = silver.rebuild_products(
        Lake.scratch(spark), read_products(spark, data_dir)
    )
    return products.select(*bronze.PRODUCTS_SCHEMA)


def silver_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver stores, with one row per store ID."""
    stores = silver.rebuild_stores(Lake.scratch(spark), read_stores(spark, data_dir))
    return stores.select(*bronze.STORES_SCHEMA)


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish orders and USD revenue per UTC day."""
    return _publish_report(spark, data_dir, gold.DAILY_SALES)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish USD revenue per calendar month."""
    return _publish_report(spark, data_dir, gold.MONTHLY_REVENUE)


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish units sold and USD revenue per product."""
    products = silver.deduplicate_products(read_products(spark, data_dir))
    return _publish_report(spark, data_dir, gold.PRODUCT_PERFORMANCE, products)


def store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish USD revenue and transactions per store."""
    stores = silver.deduplicate_stores(read_stores(spark, data_dir))
    return _publish_report(spark, data_dir, gold.STORE_REVENUE, stores)


def incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental load after each delivery and return the final silver sales."""
    lake = Lake.scratch(spark)
    for sales in incremental.iter_delivery_snapshots(read_sales(spark, data_dir)):
        incremental.load_new_sales(lake, sales)
    return lake.read(silver.SALES_TABLE).select(*silver.SALES)


def incremental_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure before the last watermark commit, then restart and run once more.

    Returns the metrics of every run, with ``quarantined`` counted from the quarantine table so
    that duplicate writes are visible.
    """
    lake = Lake.scratch(spark)
    *earlier_snapshots, final_snapshot = incremental.iter_delivery_snapshots(
        read_sales(spark, data_dir)
    )
    for sales in earlier_snapshots:
        incremental.load_new_sales(lake, sales)
    incremental.write_tables(lake, final_snapshot)
    for _ in range(2):  # The first run recovers; the second has no new rows.
        incremental.load_new_sales(lake, final_snapshot)

    quarantine_counts = (
        lake.read(silver.QUARANTINE_TABLE)
        .groupBy(F.col(silver.DELIVERED_AT).alias("mark"))
        .agg(F.count("*").alias("stored"))
    )
    return (
        incremental.get_run_metrics(lake)
        .join(quarantine_counts, "mark", "left")
        .withColumn("quarantined", F.coalesce("stored", F.lit(0)))
        .drop("stored")
    )


def incremental_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivery in order and return a snapshot of gold daily sales at each watermark."""
    lake = Lake.scratch(spark)
    snapshots = []
    for sales in incremental.iter_delivery_snapshots(read_sales(spark, data_dir)):
        incremental.load_new_sales(lake, sales)
        watermark = timestamp_ntz_literal(
            silver.get_sales_watermark(lake).value()
        ).alias("mark")
        daily_report = lake.publish(
            gold.DAILY_SALES.table_name, gold.DAILY_SALES.follow(lake)
        )
        snapshots.append(daily_report.select(watermark, "*"))
    return union_by_name(snapshots)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries, apply the late rates, and return each quarantined sale's replay outcome."""
    lake = Lake.scratch(spark)
    incremental.load_new_sales(lake, read_sales(spark, data_dir))
    released_amount = F.when(
        F.col("outcome") == replay.RELEASED, F.col("total_amount_usd")
    )
    return replay.replay_quarantine(lake, LATE_EXCHANGE_RATES).select(
        "transaction_id",
        silver.DELIVERED_AT,
        "currency",
        "outcome",
        released_amount.alias("total_amount_usd"),
    )


def rebuild_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sales that incremental loading keeps but a full rebuild would remove."""
    return audits.find_rebuild_drift(read_sales(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sales dates affected by late-arriving or corrected rows in each delivery."""
    return audits.find_late_arrivals(read_sales(spark, data_dir))


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in the three raw datasets."""
    violations = {
        "retail_sales": audit_key(read_sales(spark, data_dir), "transaction_id"),
        "retail_products": audit_key(read_products(spark, data_dir), "product_id"),
        "retail_stores": audit_key(read_stores(spark, data_dir), "store_id"),
    }
    return union_with_label(violations, "table_name")


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sales row counts and revenue between bronze and gold."""
    return audits.reconcile_revenue(
        read_sales(spark, data_dir),
        read_products(spark, data_dir),
        read_stores(spark, data_dir),
    )
