"""Full and incremental retail loads from landing files to bronze, silver and gold."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.operators.reshape import union_with_label
from tierline.plans.retail import bronze, gold, incremental, silver
from tierline.sources.lake import Lake
from tierline.steps import run_concurrently

TABLES = (
    bronze.SALES_TABLE,
    bronze.PRODUCTS_TABLE,
    bronze.STORES_TABLE,
    silver.SALES_TABLE,
    silver.QUARANTINE_TABLE,
    silver.PRODUCTS_TABLE,
    silver.STORES_TABLE,
    *(report.table_name for report in gold.REPORTS),
)


def run_full_load(lake: Lake, landing_dir: str, single_line: bool = False) -> DataFrame:
    """Ingest landing files, rebuild silver and gold, and summarize the stored tables.

    Each layer is built from the persisted upstream layer. The load is idempotent: it can be rerun
    at any time, including after a failure, without duplicating rows.
    """
    bronze.ingest(lake, landing_dir, single_line)
    run_concurrently(
        lake.spark,
        lambda: silver.rebuild_sales(lake, lake.read(bronze.SALES_TABLE)),
        lambda: silver.rebuild_dimensions(lake),
    )
    gold.publish_all(lake)
    return summarize_tables(lake)


def run_incremental_load(
    lake: Lake, landing_dir: str, single_line: bool = False
) -> DataFrame:
    """Ingest landing files, update silver and gold incrementally, and return metrics for all runs."""
    bronze.ingest(lake, landing_dir, single_line)
    run_concurrently(
        lake.spark,
        lambda: incremental.load_new_sales(lake, lake.read(bronze.SALES_TABLE)),
        lambda: silver.rebuild_dimensions(lake),
    )
    gold.publish_all(lake, incrementally=True)
    return incremental.get_run_metrics(lake)


def summarize_tables(lake: Lake) -> DataFrame:
    """Return the row count of each stored retail table and the total revenue of each gold table."""
    return _build_summary({name: lake.read(name) for name in TABLES})


def summarize_catalog_tables(lake: Lake) -> DataFrame:
    """Return the :func:`summarize_tables` summary, reading the tables through the catalog."""
    return _build_summary(
        {name: lake.spark.table(lake.catalog_prefix + name) for name in TABLES}
    )


def _build_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    def compute_metrics(df: DataFrame) -> DataFrame:
        revenue = (
            F.sum(gold.REVENUE_COLUMN)
            if gold.REVENUE_COLUMN in df.columns
            else F.lit(None)
        )
        return df.agg(
            F.count("*").alias("row_count"),
            revenue.cast("decimal(38,2)").alias("revenue_usd"),
        )

    return union_with_label(
        {name: compute_metrics(df) for name, df in tables.items()}, "table_name"
    )
