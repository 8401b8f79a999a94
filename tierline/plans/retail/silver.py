"""Silver layer: one validated row per sale, product and store, in UTC and USD."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.times import parse_utc_time, timestamp_ntz_literal, utc_now
from tierline.functions.values import any_null, any_of, holds, lookup_value
from tierline.operators.dedup import get_latest_per_key
from tierline.operators.joins import null_safe_join
from tierline.plans.retail import bronze
from tierline.sources.columns import conform_to_schema
from tierline.sources.lake import Lake
from tierline.sources.marks import HighWaterMark
from tierline.sources.parquet import rebalance_partitions
from tierline.sources.table import Table

SALES_TABLE = "silver.sales"
QUARANTINE_TABLE = "silver.sales_quarantine"
PRODUCTS_TABLE = "silver.products"
STORES_TABLE = "silver.stores"

DELIVERED_AT = "bronze_ingestion_timestamp"
PROCESSED_AT = "silver_processing_timestamp"

# Each delivery is partitioned into NUM_BUCKETS buckets by a hash of the transaction ID.
BUCKET_COLUMN = "id_bucket"
NUM_BUCKETS = 16

SALES = {
    "transaction_id": "string",
    "transaction_ts_utc": "timestamp_ntz",
    "store_id": "string",
    "product_id": "string",
    "quantity": "int",
    "unit_price": "decimal(12,2)",
    "discount": "decimal(12,2)",
    "currency": "string",
    "exchange_rate": "decimal(4,3)",
    "total_amount_corrected": "decimal(24,2)",
    "total_amount_usd": "decimal(29,5)",
    DELIVERED_AT: "timestamp_ntz",
}
STORED_SALES_SCHEMA = {**SALES, PROCESSED_AT: "timestamp_ntz"}

# US dollars per unit of each accepted currency.
EXCHANGE_RATES = {"USD": Decimal("1"), "INR": Decimal("0.012"), "EUR": Decimal("1.1")}


def normalize_sales(
    sales: DataFrame,
    rates: Mapping[str, Decimal] = EXCHANGE_RATES,
    default_zone: str = "UTC",
) -> DataFrame:
    """Convert bronze sales to the silver schema, with UTC timestamps and amounts recomputed in USD.

    The discount is an amount, not a rate. All arithmetic is decimal, so nothing is rounded.
    Columns outside the bronze schema are passed through.
    """
    rate = lookup_value(F.col("currency"), rates)
    amount = F.col("quantity") * F.col("unit_price") - F.col("discount")
    derived_columns = {
        "transaction_ts_utc": parse_utc_time(
            F.col("transaction_timestamp"), default_zone
        ),
        "exchange_rate": rate,
        "total_amount_corrected": amount,
        "total_amount_usd": amount * rate,
        DELIVERED_AT: F.col(bronze.INGESTED_AT),
    }
    passthrough_schema = {
        name: dtype
        for name, dtype in sales.dtypes
        if name not in bronze.INGESTED_SALES_SCHEMA
    }
    return conform_to_schema(
        sales.withColumns(derived_columns), {**SALES, **passthrough_schema}
    )


def get_quarantine_rules() -> dict[str, Column]:
    """Return the quarantine conditions for normalized sales, keyed by reason in precedence order.

    A missing timestamp, price or transaction ID is allowed because the goods were still sold.
    """
    return {
        "no_positive_quantity": ~holds(F.col("quantity") > 0),
        "no_store": any_null("store_id"),
        "no_product": any_null("product_id"),
        "unknown_currency": any_null("exchange_rate"),
    }


def is_valid() -> Column:
    """Return a non-null boolean column that is true if a normalized sale passes validation."""
    return ~any_of(get_quarantine_rules().values())


def deduplicate_sales(
    sales: DataFrame, per_delivery: bool = False, with_copies: bool = False
) -> DataFrame:
    """Keep the latest delivered version of each bronze sale, valid or not, and normalize it.

    ``per_delivery`` deduplicates within each delivery instead. ``with_copies`` adds the
    number of bronze rows that each output row represents.
    """
    keys = (
        ["transaction_id", bronze.INGESTED_AT] if per_delivery else ["transaction_id"]
    )
    versions = sales.select(
        bronze.INGESTED_AT, *bronze.SALES_SCHEMA
    )  # Rank by ingestion time first.
    return normalize_sales(get_latest_per_key(versions, keys, with_copies=with_copies))


def get_valid_sales(sales: DataFrame) -> DataFrame:
    """Return the rows that a full rebuild writes to silver sales."""
    return deduplicate_sales(sales).filter(is_valid())


def deduplicate_products(products: DataFrame) -> DataFrame:
    """Keep one row per product ID, so that join fan-out cannot inflate revenue."""
    return _deduplicate_by_key(products.select(*bronze.PRODUCTS_SCHEMA), "product_id")


def deduplicate_stores(stores: DataFrame) -> DataFrame:
    """Keep one row per store ID."""
    return _deduplicate_by_key(stores.select(*bronze.STORES_SCHEMA), "store_id")


def _deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    return get_latest_per_key(df.filter(F.col(key).isNotNull()), [key])


def stamp(df: DataFrame) -> DataFrame:
    """Add the processing timestamp column."""
    return df.withColumn(PROCESSED_AT, timestamp_ntz_literal(utc_now()))


def with_bucket(df: DataFrame) -> DataFrame:
    """Add ``BUCKET_COLUMN`` using Spark's shuffle hash, so each deduplication task spans few buckets."""
    return df.withColumn(
        BUCKET_COLUMN, F.pmod(F.hash("transaction_id"), F.lit(NUM_BUCKETS))
    )


def get_sales_table(lake: Lake) -> Table:
    """Return silver sales, partitioned by delivery and bucket so a correction rewrites one partition."""
    return lake.table(SALES_TABLE, partition_by=[DELIVERED_AT, BUCKET_COLUMN])


def get_sales_watermark(lake: Lake) -> HighWaterMark:
    """Return the ingestion-time watermark up to which bronze sales have been loaded into silver."""
    return HighWaterMark(lake.journal(f"marks/{SALES_TABLE}"))


def rebuild_sales(lake: Lake, sales: DataFrame) -> None:
    """Rebuild the silver sales and quarantine tables from all bronze sales.

    Deduplication runs before validation, so an invalid latest version supersedes older valid ones.
    The watermark is also advanced so that incremental loads can resume from it; an interrupted
    rebuild must be rerun first.
    """
    deliveries = sales.select(bronze.INGESTED_AT).distinct()
    delivery_count, max_ingested_at = deliveries.agg(
        F.count("*"), F.max(bronze.INGESTED_AT)
    ).first()
    valid = rebalance_partitions(
        with_bucket(stamp(get_valid_sales(sales))),
        [DELIVERED_AT, BUCKET_COLUMN],
        delivery_count,
    )
    lake.log.record(SALES_TABLE, lambda: get_sales_table(lake).replace(valid))
    # An ID missing from silver has an invalid latest row, so only invalid rows are deduplicated again.
    raw_sales = sales.select(bronze.INGESTED_AT, *bronze.SALES_SCHEMA).withColumn(
        "raw", F.struct("*")
    )
    invalid = deduplicate_sales(
        normalize_sales(raw_sales).filter(~is_valid()).select("raw.*")
    )
    silver_ids = lake.read(SALES_TABLE).select("transaction_id")
    rebuild_quarantine(
        lake, null_safe_join(invalid, silver_ids, ["transaction_id"], "left_anti")
    )
    if max_ingested_at is not None:
        get_sales_watermark(lake).advance(max_ingested_at)


def rebuild_quarantine(lake: Lake, deduplicated: DataFrame) -> DataFrame:
    """Overwrite the quarantine table with the invalid rows of the deduplicated sales."""
    return lake.publish(QUARANTINE_TABLE, stamp(deduplicated.filter(~is_valid())))


def rebuild_products(lake: Lake, products: DataFrame) -> DataFrame:
    """Overwrite the silver products table."""
    return lake.publish(PRODUCTS_TABLE, stamp(deduplicate_products(products)))


def rebuild_stores(lake: Lake, stores: DataFrame) -> DataFrame:
    """Overwrite the silver stores table."""
    return lake.publish(STORES_TABLE, stamp(deduplicate_stores(stores)))


def rebuild_dimensions(lake: Lake) -> None:
    """Rebuild silver products and stores from their bronze tables."""
    rebuild_products(lake, lake.read(bronze.PRODUCTS_TABLE))
    rebuild_stores(lake, lake.read(bronze.STORES_TABLE))
