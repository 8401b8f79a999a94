"""Load daily customer, product and order files into typed staging tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from itertools import compress

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.functions.values import all_of, lookup_value
from tierline.operators.changes import overwrite_partitions
from tierline.operators.checks import enforce_checks
from tierline.operators.reshape import union_by_name, union_with_label
from tierline.sources.catalog import Database
from tierline.sources.delimited import PATH
from tierline.sources.lake import Lake
from tierline.sources.landing import FILE_SUFFIX_COLUMN, Feed, is_malformed_input
from tierline.sources.scratch import materialize
from tierline.sources.table import Table, TableVersion
from tierline.steps import map_concurrently

FILE_DATE = "file_date"
FILE_DATE_FORMAT = "%Y%m%d"

CUSTOMERS = "stg_customers"
PRODUCTS = "stg_products"
ORDERS = "stg_orders"

CUSTOMERS_SCHEMA = {
    "customer_id": "string",
    "first_name": "string",
    "last_name": "string",
    "email": "string",
    "signup_date": "date",
    "country": "string",
}
PRODUCTS_SCHEMA = {
    "product_id": "string",
    "product_name": "string",
    "category": "string",
    "unit_price": "decimal(10,2)",
}
ORDERS_SCHEMA = {
    "order_id": "string",
    "order_timestamp": "timestamp_ntz",
    "customer_id": "string",
    "product_id": "string",
    "quantity": "int",
    "total_amount": "decimal(10,2)",
    "currency": "string",
    "status": "string",
}

FEEDS = {
    CUSTOMERS: Feed("customers", "csv", CUSTOMERS_SCHEMA),
    PRODUCTS: Feed("products", "csv", PRODUCTS_SCHEMA),
    ORDERS: Feed("orders", "json", ORDERS_SCHEMA),
}
SCHEMAS = {name: {**feed.columns, FILE_DATE: "date"} for name, feed in FEEDS.items()}

# Declared maximum lengths of the warehouse's string columns, in code points.
MAX_COLUMN_LENGTHS = {
    "customer_id": 50,
    "first_name": 100,
    "last_name": 100,
    "email": 200,
    "country": 100,
    "product_id": 50,
    "product_name": 255,
    "category": 100,
    "order_id": 50,
    "currency": 10,
    "status": 50,
}


def table(lake: Lake, table_name: str) -> Table:
    """Return a staging table, partitioned by file date."""
    return lake.table(f"staging.{table_name}", partition_by=[FILE_DATE])


def read_all(lake: Lake) -> dict[str, DataFrame]:
    """Read the three staging tables."""
    return {name: table(lake, name).read() for name in FEEDS}


def with_file_date(df: DataFrame) -> DataFrame:
    """Derive ``file_date`` from the file name suffix. Late-arriving orders get their file's date."""
    return df.withColumn(FILE_DATE, F.to_date(FILE_SUFFIX_COLUMN, "yyyyMMdd")).drop(
        FILE_SUFFIX_COLUMN
    )


def list_days_between(start: date, end: date) -> list[date]:
    """List the days from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def list_landed_days(
    spark: SparkSession, landing_dir: str, table_name: str
) -> list[date]:
    """List the days for which a staging table's file has landed."""
    suffixes = FEEDS[table_name].stamps(spark, landing_dir)
    return [datetime.strptime(suffix, FILE_DATE_FORMAT).date() for suffix in suffixes]


def stage_valid_files(
    lake: Lake,
    landing_dir: str,
    table_name: str,
    days: Sequence[date],
    single_line: bool = False,
) -> list[date]:
    """Stage the given days, skipping any with a malformed file, and return the skipped days.

    The columns of all files are validated in one pass. If a malformed record then fails the
    combined read, each day is read separately so that one bad day does not block the others.
    """
    spark = lake.spark
    feed = replace(FEEDS[table_name], single_line=single_line)
    days_by_suffix = _get_landed_days_by_suffix(spark, landing_dir, table_name, days)
    file_metadata = feed.describe_files(
        spark, landing_dir, list(days_by_suffix)
    ).collect()
    valid_suffixes = sorted(
        days_by_suffix.keys() - feed.incomplete(list(days_by_suffix), file_metadata)
    )

    def is_parseable(suffix: str) -> bool:
        df = feed.read(spark, landing_dir, [suffix], file_metadata)
        return _try_input_step(df.write.format("noop").mode("append").save)

    def write(suffixes: Sequence[str]) -> None:
        _overwrite_day_partitions(
            lake,
            table_name,
            days,
            lambda: feed.read(spark, landing_dir, suffixes, file_metadata),
        )

    if not _try_input_step(lambda: write(valid_suffixes)):
        valid_suffixes = list(
            compress(
                valid_suffixes, map_concurrently(spark, is_parseable, valid_suffixes)
            )
        )
        write(valid_suffixes)
    return sorted(
        days_by_suffix[suffix] for suffix in days_by_suffix.keys() - valid_suffixes
    )


def check_files(
    spark: SparkSession, landing_dir: str, single_line: bool = False
) -> DataFrame:
    """Return a per-file validation report, or raise ``QualityError`` with it if a column is missing.

    ``day_passed`` is true if the file's day has all three datasets and no file is missing columns.
    """

    def describe_feed(feed: Feed) -> DataFrame:
        suffixes = feed.stamps(spark, landing_dir)
        counts = feed.count_records(spark, landing_dir, suffixes)
        return feed.describe_files(spark, landing_dir, suffixes).join(
            counts, PATH, "left"
        )

    feeds = (replace(feed, single_line=single_line) for feed in FEEDS.values())
    file_metadata = with_file_date(
        union_with_label({feed.name: describe_feed(feed) for feed in feeds}, "dataset")
    )
    passed = F.size("missing") == 0
    day_window = Window.partitionBy(FILE_DATE)
    has_all_datasets = F.size(F.collect_set("dataset").over(day_window)) == len(FEEDS)
    report = file_metadata.select(
        FILE_DATE,
        "dataset",
        F.col(PATH).alias("path"),
        F.coalesce("record_count", F.lit(0)).alias("record_count"),
        "missing",
        passed.alias("passed"),
        (has_all_datasets & F.bool_and(passed).over(day_window)).alias("day_passed"),
    )
    return enforce_checks(materialize(report))


def summarize_by_dataset(report: DataFrame) -> DataFrame:
    """Aggregate the :func:`check_files` report by day, dataset and file name prefix (``part``)."""
    file_prefix = F.regexp_extract("path", r"/([A-Za-z]*)[^/]*$", 1).alias("part")
    expected_columns = lookup_value(
        F.col("dataset"), {f.name: F.lit(list(f.columns)) for f in FEEDS.values()}
    )
    missing_columns = F.array_intersect(
        expected_columns, F.flatten(F.collect_set("missing"))
    )
    return report.groupBy(FILE_DATE, "dataset", file_prefix).agg(
        F.sum("record_count").alias("record_count"),
        F.array_join(missing_columns, ",").alias("missing_columns"),
        F.bool_and("day_passed").alias("day_passed"),
    )


def backfill(
    lake: Lake, landing_dir: str, start: date, end: date, table_name: str = ORDERS
) -> DataFrame:
    """Reload a date range, reading only the files in that range, and return the staged rows.

    Each missing file is logged as a failure.
    """
    days = list_days_between(start, end)
    days_by_suffix = _get_landed_days_by_suffix(
        lake.spark, landing_dir, table_name, days
    )
    _overwrite_day_partitions(
        lake,
        table_name,
        days,
        lambda: FEEDS[table_name].read(lake.spark, landing_dir, list(days_by_suffix)),
    )
    for day in sorted(set(days) - set(days_by_suffix.values())):
        lake.log.failed(f"staging.{table_name}", f"{day}: missing_file")
    staged = table(lake, table_name).read().filter(F.col(FILE_DATE).between(start, end))
    return staged.select(FILE_DATE, *FEEDS[table_name].columns)


def summarize_readiness(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize staged data per day. A day is ``ready`` once all three tables have rows for it."""
    count_columns = {
        CUSTOMERS: "customer_rows",
        PRODUCTS: "product_rows",
        ORDERS: "order_rows",
    }
    combined = union_by_name(
        staged[name].withColumn(column, F.lit(1))
        for name, column in count_columns.items()
    )
    return (
        combined.groupBy(FILE_DATE)
        .agg(
            *(F.count(column).alias(column) for column in count_columns.values()),
            F.sum("total_amount").cast("decimal(38,2)").alias("order_amount"),
        )
        .withColumn(
            "ready", all_of(F.col(column) > 0 for column in count_columns.values())
        )
    )


def create_catalog_tables(database: Database) -> None:
    """Create any missing staging tables in a catalog database and verify that they all exist."""
    database.create(SCHEMAS)
    database.require(*SCHEMAS)


def load_catalog_tables(database: Database, staged: Mapping[str, DataFrame]) -> None:
    """Truncate and reload the catalog's staging tables, matching columns by name."""
    map_concurrently(
        database.spark, lambda name: database.load(name, staged[name]), staged
    )


def _get_landed_days_by_suffix(
    spark: SparkSession, landing_dir: str, table_name: str, days: Sequence[date]
) -> dict[str, date]:
    landed_days = sorted(
        set(list_landed_days(spark, landing_dir, table_name)) & set(days)
    )
    return {day.strftime(FILE_DATE_FORMAT): day for day in landed_days}


def _overwrite_day_partitions(
    lake: Lake,
    table_name: str,
    days: Sequence[date],
    read_source: Callable[[], DataFrame],
) -> None:
    def write() -> TableVersion:
        df = with_file_date(read_source()).select(*SCHEMAS[table_name])
        return overwrite_partitions(
            table(lake, table_name), F.col(FILE_DATE).isin(*days), df
        )

    lake.log.record(f"staging.{table_name}", write)


def _try_input_step(step: Callable[[], object]) -> bool:
    """Run a step and return whether its input was well-formed. Other errors are re-raised."""
    try:
        step()
    except Exception as error:
        if not is_malformed_input(error):
            raise
        return False
    return True
