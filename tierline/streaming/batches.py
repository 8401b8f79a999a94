"""Exactly-once streaming writes to versioned tables."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierline.operators.layout import compact
from tierline.sources import files
from tierline.sources.lake import Lake
from tierline.sources.scratch import scratch_scope
from tierline.sources.table import BatchId, Table

BATCHES_PER_COMPACTION = 100


def start_stream(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, BatchId], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``write_batch`` for each micro-batch.

    The query processes all available data and stops, unless ``every`` sets a trigger interval
    such as ``"1 minute"``.

    After a failure, Spark replays a micro-batch with the same number. Passing the ``BatchId`` to
    each table write makes the replay idempotent. A new checkpoint restarts numbering at 0, so
    tables reject its batches, and its input files stay unprocessed, until the tables are reset.
    """
    checkpoint = lake.stream_checkpoint(name)

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        with lake.log.failures_of(name), scratch_scope(lake.spark):
            query_id = json.loads(
                files.read_text(lake.spark, f"{checkpoint}/metadata")
            )["id"]
            write_batch(batch_df, BatchId(name, batch_number, query_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def make_append_writer(table: Table) -> Callable[[DataFrame, BatchId], None]:
    """Return a writer that appends each micro-batch and periodically compacts small files."""

    def append_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        table.append(batch_df, batch_id)
        if (batch_id.position + 1) % BATCHES_PER_COMPACTION == 0:
            compact(table)

    return append_batch


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
