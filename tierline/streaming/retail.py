"""Streaming updates to silver sales and gold store revenue.

The streaming checkpoint replaces the high-water mark, so load a lake with either this stream or
the incremental load, not both. A delivery is never split across micro-batches.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierline.plans.retail import bronze, gold, incremental, silver
from tierline.sources.lake import Lake
from tierline.sources.table import BatchId
from tierline.streaming.batches import start_stream


def start_sales_upsert(
    lake: Lake,
    landing: str,
    raw_stores_df: DataFrame | None = None,
    every: str | None = None,
    single_line: bool = False,
) -> StreamingQuery:
    """Upsert incoming sales into silver and quarantine invalid records.

    If ``raw_stores_df`` is provided, gold store revenue is refreshed after every micro-batch.
    """

    def refresh_gold() -> None:
        if raw_stores_df is not None:
            revenue_df = gold.STORE_REVENUE.follow(
                lake, silver.deduplicate_stores(raw_stores_df)
            )
            lake.publish(gold.STORE_REVENUE.table_name, revenue_df)

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        incremental.merge(lake, incremental.SalesIncrement.prepare(batch_df), batch_id)
        refresh_gold()

    incremental.create_tables(lake)
    if not lake.table(gold.STORE_REVENUE.table_name).exists():
        refresh_gold()
    raw_sales_df = replace(bronze.SALES_FEED, single_line=single_line).stream(
        lake.spark, landing
    )
    sales_df = raw_sales_df.withColumn(bronze.INGESTED_AT, bronze.parse_arrival_time())
    return start_stream(lake, "retail_sales", sales_df, write_batch, every)
