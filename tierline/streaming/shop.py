"""Stream the shop's daily files into the staging and current orders tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierline.operators.changes import upsert_latest_into_table
from tierline.plans.shop import staging, star
from tierline.plans.shop.staging import FILE_DATE
from tierline.sources.lake import Lake
from tierline.sources.scratch import materialize
from tierline.sources.table import BatchId
from tierline.streaming.batches import make_append_writer, start_stream

CURRENT_ORDERS_TABLE = "warehouse.current_orders"


def start_staging(
    lake: Lake, landing: str, every: str | None = None
) -> list[StreamingQuery]:
    """Append each landed file to its staging table exactly once, regardless of its file date."""

    def start_feed(feed_name: str) -> StreamingQuery:
        feed_df = staging.with_file_date(
            staging.FEEDS[feed_name].stream(lake.spark, landing)
        )
        table = staging.table(lake, feed_name)
        table.create(dict(feed_df.dtypes))
        return start_stream(lake, feed_name, feed_df, make_append_writer(table), every)

    return [start_feed(feed_name) for feed_name in staging.FEEDS]


def start_current_orders(
    lake: Lake, landing: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest valid version of each order across days, regardless of arrival order.

    State is kept in the table rather than executor memory, so it can hold every order ever placed.
    """
    orders_df = staging.with_file_date(
        staging.FEEDS[staging.ORDERS].stream(lake.spark, landing)
    )
    table = lake.table(CURRENT_ORDERS_TABLE, partition_by=[FILE_DATE])
    table.create(dict(orders_df.dtypes))

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        latest_df = materialize(star.get_latest_valid_orders(batch_df, ["order_id"]))
        upsert_latest_into_table(
            table, latest_df, ["order_id"], star.order_precedence(), batch_id
        )

    return start_stream(lake, "current_orders", orders_df, write_batch, every)


def current_orders(lake: Lake) -> DataFrame:
    """Read the current orders with the fact table columns and each order's source file date."""
    return star.select_fact_columns(lake.read(CURRENT_ORDERS_TABLE)).select(
        *star.FACT_COLUMNS, FILE_DATE
    )
