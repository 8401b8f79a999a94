"""Clean and query point-of-sale transactions."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tierline.functions.times import parse_date
from tierline.functions.values import any_null
from tierline.operators.dedup import DUPLICATE_COUNT_COL, deduplicate_with_counts
from tierline.operators.imputation import impute_with_mode
from tierline.operators.ordering import top_rows
from tierline.operators.reshape import union_by_name
from tierline.sources.lake import Lake
from tierline.sources.records import from_records

TRANSACTION_SCHEMA = {
    "transaction_id": "bigint",
    "store_id": "bigint",
    "store_name": "string",
    "sale_date": "string",
    "product_id": "bigint",
    "product_name": "string",
    "quantity": "int",
    "unit_price": "decimal(12,2)",
    "total": "decimal(12,2)",
    "customer_id": "bigint",
    "promo_code": "string",
}

CLEANED_TABLE = "silver.till_transactions"
DEDUP_JOURNAL = "till_repeats"

HIGH_VALUE_THRESHOLD = 50
TOP_PRODUCTS_LIMIT = 5

# Each derived column as a fraction of the transaction total.
DERIVED_COLUMN_RATIOS = {"discounted_price": Decimal("0.90"), "profit": Decimal("0.30")}


def append_records(transactions: DataFrame, *entries: Mapping[str, Any]) -> DataFrame:
    """Append manually entered rows. Each entry maps column names to values or lists of values."""
    for entry in entries:
        if not isinstance(entry, Mapping):
            raise TypeError(
                f"an entry maps field names to values; got {type(entry).__name__}"
            )
    spark = transactions.sparkSession
    schema = dict(transactions.dtypes)
    return union_by_name(
        [transactions, *(from_records(spark, entry, schema) for entry in entries)]
    )


def parse_sale_date(transactions: DataFrame) -> DataFrame:
    """Parse the ``sale_date`` string as a date; invalid values become null."""
    return transactions.withColumn("sale_date", parse_date(F.col("sale_date")))


def is_complete() -> Column:
    """Check that a parsed transaction has a non-null sale date, product ID and quantity."""
    return ~any_null("sale_date", "product_id", "quantity")


def clean(transactions: DataFrame) -> DataFrame:
    """Drop incomplete rows, impute promo codes, deduplicate and add discounted price and profit.

    ``DUPLICATE_COUNT_COL`` holds the number of input rows behind each output row. Imputation runs
    first, so rows that differ only by a missing promo code may be treated as duplicates.
    """
    complete_rows = parse_sale_date(transactions).filter(is_complete())
    derived_cols = {
        name: F.col("total") * ratio for name, ratio in DERIVED_COLUMN_RATIOS.items()
    }
    return deduplicate_with_counts(
        impute_with_mode(complete_rows, "promo_code")
    ).withColumns(derived_cols)


def clean_and_store(lake: Lake, transactions: DataFrame) -> DataFrame:
    """Overwrite the cleaned table and log row counts before and after deduplication."""
    row_counts = Observation()
    cleaned = clean(transactions).observe(
        row_counts,
        F.coalesce(F.sum(DUPLICATE_COUNT_COL), F.lit(0)).alias("rows_before"),
        F.count("*").alias("rows_after"),
    )
    published = lake.publish(CLEANED_TABLE, cleaned.drop(DUPLICATE_COUNT_COL))
    lake.journal(DEDUP_JOURNAL).add(row_counts.get)
    return published


def filter_high_value(
    transactions: DataFrame, threshold: int = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return transactions whose total exceeds ``threshold``, with store details."""
    high_value = transactions.filter(F.col("total") > threshold)
    return high_value.select("transaction_id", "total", "store_id", "store_name")


def summarize_date_range(transactions: DataFrame, start: date, end: date) -> DataFrame:
    """Return the transaction count and total sales from ``start`` to ``end``, inclusive."""
    # ISO dates sort lexicographically, and filtering the raw string allows predicate pushdown.
    candidates = transactions.filter(
        F.col("sale_date").between(start.isoformat(), end.isoformat())
    )
    return (
        parse_sale_date(candidates)
        .filter(F.col("sale_date").isNotNull())
        .agg(
            F.count("*").alias("transaction_count"),
            F.coalesce(F.sum("total"), F.lit(0))
            .cast("decimal(38,2)")
            .alias("range_total"),
        )
    )


def get_top_products(cleaned: DataFrame, limit: int = TOP_PRODUCTS_LIMIT) -> DataFrame:
    """Return the top products by units sold, breaking ties by ascending product name."""
    product_totals = (
        cleaned.filter(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(F.sum("quantity").alias("total_quantity"))
    )
    return top_rows(product_totals, [F.desc("total_quantity"), "product_name"], limit)
