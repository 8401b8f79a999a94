"""Load, modify and query the orders table. Each write creates a new table version."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.values import all_of
from tierline.operators.changes import delete_from_table, update_table
from tierline.operators.reshape import union_with_label
from tierline.plans.orders.enrichment import enrich
from tierline.sources.delimited import read_csv
from tierline.sources.lake import Lake
from tierline.sources.parquet import rebalance_partitions
from tierline.sources.table import Table, TableVersion

ORDER_SCHEMA = {
    "order_id": "bigint",
    "customer_id": "string",
    "order_timestamp": "timestamp_ntz",
    "country": "string",
    "amount": "decimal(12,2)",
    "status": "string",
}
PARTITION_BY = ("country", "order_date")

ORDERS_TABLE = "sales.orders"
UNPARTITIONED_TABLE = "sales.orders_unpartitioned"

# Inclusive amount range for cancelling orders, and the minimum amount for retaining them.
CANCEL_AMOUNT_RANGE = (50, 200)
MINIMUM_AMOUNT = 210


def with_order_date(orders: DataFrame) -> DataFrame:
    """Add ``order_date``, which is null when ``order_timestamp`` is null."""
    return orders.withColumn("order_date", F.col("order_timestamp").cast("date"))


def store_orders(lake: Lake, orders: DataFrame) -> Table:
    """Overwrite the orders table, partitioned by country and order date."""
    table = lake.table(ORDERS_TABLE, PARTITION_BY)
    table.replace(rebalance_partitions(orders, PARTITION_BY))
    return table


def mark_paid(table: Table) -> TableVersion:
    """Update the status of all ``CREATED`` orders to ``PAID``."""
    return update_table(table, F.col("status") == "CREATED", {"status": F.lit("PAID")})


def append_enriched(table: Table, orders: DataFrame) -> TableVersion:
    """Append orders with a coupon code and payment method, evolving the schema if needed."""
    return table.append(enrich(orders))


def cancel_by_amount(
    table: Table, amount_range: tuple[int, int] = CANCEL_AMOUNT_RANGE
) -> TableVersion:
    """Cancel orders within an inclusive amount range, regardless of status."""
    return update_table(
        table, F.col("amount").between(*amount_range), {"status": F.lit("CANCELLED")}
    )


def delete_below_minimum(
    table: Table, min_amount: int = MINIMUM_AMOUNT
) -> TableVersion:
    """Delete orders below ``min_amount``. Orders with a null amount are retained."""
    return delete_from_table(table, F.col("amount") < min_amount)


def run_lifecycle(lake: Lake, orders: DataFrame) -> Table:
    """Write orders, mark them paid, append enriched copies, then cancel and delete by amount."""
    table = store_orders(lake, orders)
    # The stored rows are already grouped by partition, so appending them needs no shuffle.
    initial_snapshot = table.read()
    mark_paid(table)
    append_enriched(table, initial_snapshot)
    cancel_by_amount(table)
    delete_below_minimum(table)
    return table


def run_from_csv(lake: Lake, path: str, single_line: bool = False) -> Table:
    """Run the full lifecycle on a CSV export of orders."""
    return run_lifecycle(
        lake, with_order_date(read_csv(lake.spark, path, ORDER_SCHEMA, single_line))
    )


def look_up_orders(
    orders: DataFrame, country: str | None = None, order_date: date | None = None
) -> DataFrame:
    """Filter stored orders by country, order date or both, using partition pruning."""
    filters = zip(PARTITION_BY, (country, order_date))
    return orders.filter(
        all_of(F.col(name) == value for name, value in filters if value is not None)
    )


def summarise_partitions(orders: DataFrame) -> DataFrame:
    """Return the row count and total amount for each partition."""
    return orders.groupBy(*PARTITION_BY).agg(
        F.count("*").alias("row_count"), _total_amount()
    )


def summarise_status_by_version(table: Table) -> DataFrame:
    """Aggregate orders by status for every version of the table."""
    snapshots = {
        version: table.read(version) for version in range(table.version().version + 1)
    }
    history = union_with_label(snapshots, "version")
    coupon = F.col("coupon_code") if "coupon_code" in history.columns else F.lit(None)
    return history.groupBy("version", "status").agg(
        F.count("*").alias("row_count"),
        _total_amount(),
        F.count(coupon).alias("coupon_rows"),
    )


def _total_amount() -> Column:
    return F.sum("amount").cast("decimal(38,2)").alias("total_amount")
