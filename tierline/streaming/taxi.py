"""Streaming updates to flagged rides and weekly statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierline.plans.taxi import rides, tables
from tierline.sources.delimited import csv_options
from tierline.sources.lake import Lake
from tierline.sources.landing import stream_files
from tierline.sources.table import BatchId
from tierline.streaming.batches import make_append_writer, start_stream


def start_flagged_rides(
    lake: Lake, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append suspicious rides to the flagged table as their CSV files land in ``folder``."""
    flagged_df = rides.flag_rides(_read_ride_stream(lake, folder))
    table = lake.table(tables.FLAGGED_TABLE)
    table.create(dict(flagged_df.dtypes))
    return start_stream(
        lake, "flagged_rides", flagged_df, make_append_writer(table), every
    )


def start_weekly_stats(
    lake: Lake, folder: str, every: str | None = None
) -> StreamingQuery:
    """Overwrite the weekly table with updated statistics as files land.

    The aggregation state is one row of sums per week. Spark creates one state store per shuffle
    partition when the query first starts, so use a low shuffle partition count for this stream.
    """
    weekly_df = rides.weekly_stats(_read_ride_stream(lake, folder))
    table = lake.table(tables.WEEKLY_TABLE)
    table.create(dict(weekly_df.dtypes))

    def write_batch(batch_df: DataFrame, _batch_id: BatchId) -> None:
        # Write replayed batches too: Spark commits its state only when the batch is computed.
        table.replace(batch_df)

    return start_stream(
        lake, "weekly_stats", weekly_df, write_batch, every, output_mode="complete"
    )


def _read_ride_stream(lake: Lake, folder: str) -> DataFrame:
    options = {**csv_options(single_line=True), "recursiveFileLookup": True}
    return rides.filter_valid_rides(
        stream_files(lake.spark, folder, "csv", rides.RIDES_SCHEMA, options)
    )
