"""Bronze layer: all raw rows, with ingestion timestamp and source system metadata."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.times import timestamp_ntz_literal, format_timestamp, utc_now
from tierline.sources.columns import Columns
from tierline.sources.delimited import infer_csv, read_csv
from tierline.sources.lake import Lake
from tierline.sources.landing import FILE_SUFFIX_COLUMN, Feed
from tierline.sources.records import from_records
from tierline.sources.table import BatchId, Table, TableVersion
from tierline.steps import run_concurrently

SALES_SCHEMA = {
    "transaction_id": "string",
    "transaction_timestamp": "string",
    "store_id": "string",
    "product_id": "string",
    "quantity": "int",
    "unit_price": "decimal(12,2)",
    "discount": "decimal(12,2)",
    "currency": "string",
}
PRODUCTS_SCHEMA = {
    "product_id": "string",
    "product_name": "string",
    "category": "string",
    "brand": "string",
    "standard_price": "decimal(12,2)",
}
STORES_SCHEMA = {
    "store_id": "string",
    "store_name": "string",
    "region": "string",
    "country": "string",
}

SALES_TABLE = "bronze.sales_raw"
PRODUCTS_TABLE = "bronze.products_raw"
STORES_TABLE = "bronze.stores_raw"

INGESTED_AT = "ingestion_timestamp"
INGESTED_SALES_SCHEMA = {
    **SALES_SCHEMA,
    INGESTED_AT: "timestamp_ntz",
    "source_system": "string",
}

# Each sales delivery's file suffix is its UTC arrival time, with microsecond precision.
SALES_FEED = Feed("sales", "csv", SALES_SCHEMA)
FILE_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S.%f"
SPARK_FILE_TIMESTAMP_FORMAT = "yyyyMMdd'T'HHmmss.SSSSSS"

PRODUCTS_FILE = "products.csv"
STORES_FILE = "stores.csv"

_WRITER_ID = "deliveries"


@dataclass(frozen=True)
class Delivery:
    """A delivered batch of sales. ``number`` is its 1-based position in ingestion order."""

    number: int
    stamp: str
    ingested_at: datetime

    @property
    def source_system(self) -> str:
        """The lineage label that links bronze rows to this delivery."""
        return "sales_csv" if self.number == 1 else f"sales_batch_{self.number}"


def list_new_deliveries(lake: Lake, landing_dir: str) -> list[Delivery]:
    """List deliveries in the landing directory not yet ingested into bronze, oldest first.

    A delivery's ingestion time is its arrival time. An out-of-order delivery instead gets a time
    just after the latest one, so it falls past the high-water mark of every downstream load.
    """
    table = get_sales_table(lake)
    ingested = set(table.version().inputs if table.exists() else ())
    watermark = table.position(_WRITER_ID)
    deliveries = []
    latest_ts = datetime.fromisoformat(watermark) if watermark else datetime.min
    for suffix in sorted(set(SALES_FEED.stamps(lake.spark, landing_dir)) - ingested):
        latest_ts = max(
            datetime.strptime(suffix, FILE_TIMESTAMP_FORMAT),
            latest_ts + timedelta(microseconds=1),
        )
        deliveries.append(
            Delivery(len(ingested) + len(deliveries) + 1, suffix, latest_ts)
        )
    return deliveries


def parse_arrival_time() -> Column:
    """Parse the arrival time from the file suffix of a row read from ``SALES_FEED``."""
    return F.to_timestamp_ntz(
        F.col(FILE_SUFFIX_COLUMN), F.lit(SPARK_FILE_TIMESTAMP_FORMAT)
    )


def stamp(df: DataFrame, source_system: str, ingested_at: datetime) -> DataFrame:
    """Add the ingestion timestamp and source system columns."""
    return df.withColumns(
        {
            INGESTED_AT: timestamp_ntz_literal(ingested_at),
            "source_system": F.lit(source_system),
        }
    )


def get_sales_table(lake: Lake) -> Table:
    """Return the bronze sales table, partitioned by delivery so incremental loads skip old data."""
    return lake.table(SALES_TABLE, partition_by=[INGESTED_AT])


def ingest_sales(lake: Lake, landing_dir: str, single_line: bool = False) -> None:
    """Append new deliveries to bronze sales exactly once, in one scan, preserving all columns."""
    table = get_sales_table(lake)
    feed = replace(SALES_FEED, single_line=single_line)
    table.create(INGESTED_SALES_SCHEMA)
    deliveries = list_new_deliveries(lake, landing_dir)
    suffixes = [delivery.stamp for delivery in deliveries]

    def append_deliveries() -> TableVersion:
        df = _add_ingestion_metadata(
            feed.read(lake.spark, landing_dir, suffixes), deliveries
        )
        return table.append(
            df,
            BatchId(_WRITER_ID, format_timestamp(deliveries[-1].ingested_at)),
            suffixes,
        )

    if deliveries:
        lake.log.record(SALES_TABLE, append_deliveries)


def ingest(lake: Lake, landing_dir: str, single_line: bool = False) -> None:
    """Append new sales deliveries from the landing directory and overwrite products and stores.

    Set ``single_line`` if no sales record contains a line break, so that large files can be split.
    """

    def reload_table(
        table_name: str, file_name: str, schema: Columns, source_system: str
    ) -> None:
        def write() -> TableVersion:
            df = read_csv(
                lake.spark, f"{landing_dir}/{file_name}", schema, keep_others=True
            )
            return lake.table(table_name).replace(stamp(df, source_system, utc_now()))

        lake.log.record(table_name, write)

    run_concurrently(
        lake.spark,
        lambda: ingest_sales(lake, landing_dir, single_line),
        lambda: reload_table(
            PRODUCTS_TABLE, PRODUCTS_FILE, PRODUCTS_SCHEMA, "product_csv"
        ),
        lambda: reload_table(STORES_TABLE, STORES_FILE, STORES_SCHEMA, "store_csv"),
    )


def ingest_with_inferred_schema(
    lake: Lake, name: str, path: str, single_line: bool = False
) -> DataFrame:
    """Overwrite ``bronze.<name>`` with all columns from the CSV files, inferring the schema."""
    table_name = f"bronze.{name}"

    def write() -> TableVersion:
        df = stamp(infer_csv(lake.spark, path, single_line), f"{name}_csv", utc_now())
        return lake.table(table_name).replace(df)

    lake.log.record(table_name, write)
    return lake.read(table_name)


def _add_ingestion_metadata(df: DataFrame, deliveries: Sequence[Delivery]) -> DataFrame:
    schema = {
        FILE_SUFFIX_COLUMN: "string",
        INGESTED_AT: "timestamp_ntz",
        "source_system": "string",
    }
    rows = (
        (delivery.stamp, delivery.ingested_at, delivery.source_system)
        for delivery in deliveries
    )
    metadata = from_records(
        df.sparkSession, [dict(zip(schema, row)) for row in rows], schema
    )
    return (
        df.drop(INGESTED_AT, "source_system")
        .join(F.broadcast(metadata), FILE_SUFFIX_COLUMN)
        .drop(FILE_SUFFIX_COLUMN)
    )
