"""Point-of-sale queries over the ``pos_transactions`` dataset."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators import profiling
from tierline.operators.ordering import slice_rows
from tierline.plans.pos import transactions as till
from tierline.sources.lake import Lake
from tierline.sources.parquet import read_dataset

PERIOD_START = date(2025, 10, 10)
PERIOD_END = date(2025, 11, 10)

SLICES = {
    "head": slice(5),
    "all_but_last_5": slice(-5),
    "last": slice(-1, None),
    "row_501": slice(501, 502),
}


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw POS transactions."""
    return read_dataset(spark, data_dir, "pos_transactions", till.TRANSACTION_SCHEMA)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and store the transactions, adding discounted price and profit."""
    return till.clean_and_store(Lake.scratch(spark), read_transactions(spark, data_dir))


def high_value_transactions(
    spark: SparkSession, data_dir: str, threshold: int = till.HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return transactions whose total exceeds ``threshold``, with store details."""
    return till.filter_high_value(read_transactions(spark, data_dir), threshold)


def date_range_total(
    spark: SparkSession,
    data_dir: str,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Return the transaction count and total sales for an inclusive date range."""
    return till.summarize_date_range(read_transactions(spark, data_dir), start, end)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by units sold, after cleaning."""
    return till.get_top_products(till.clean(read_transactions(spark, data_dir)))


def quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, duplicate rows and nulls per column, treating invalid dates as null."""
    metrics = profiling.profile(
        till.parse_sale_date(read_transactions(spark, data_dir))
    )
    return metrics.filter(F.col("measure") != "columns").select(
        "measure", "column_name", F.col("value").cast("bigint").alias("row_count")
    )


def null_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the null fields in each transaction, treating invalid dates as null."""
    parsed = till.parse_sale_date(read_transactions(spark, data_dir))
    return profiling.null_mask(parsed, "transaction_id")


def row_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positional slices of the transactions, sorted by all columns."""
    order_by = [F.asc_nulls_last(name) for name in till.TRANSACTION_SCHEMA]
    return slice_rows(read_transactions(spark, data_dir), order_by, SLICES)
