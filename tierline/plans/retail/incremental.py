"""Incremental loading of silver sales.

The watermark tracks ingestion time, not event time, so late-arriving sales are never missed. A run
makes three writes: silver, quarantine and, last, the watermark. The first two record their batch
ID and are idempotent, so a run interrupted at any point can safely be retried.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tierline.functions.times import timestamp_ntz_literal, format_timestamp
from tierline.operators.changes import upsert_into_table
from tierline.operators.dedup import DUPLICATE_COUNT_COL, get_latest_per_key
from tierline.plans.retail import bronze, silver
from tierline.sources.lake import Lake
from tierline.sources.scratch import materialize, scratch_scope
from tierline.sources.table import BatchId, TableVersion
from tierline.steps import run_concurrently

LOG_NAME = "silver.sales_incremental"
RUN_METRICS_SCHEMA = dict.fromkeys(
    ("new_rows", "inserted", "updated", "quarantined", "silver_rows"), "bigint"
)

_WRITER_ID = "incremental load"


@dataclass(frozen=True)
class SalesIncrement:
    """Complete deliveries, deduplicated to one normalized row per delivery and transaction."""

    kept: DataFrame
    bronze_rows: int
    oldest: datetime | None
    newest: datetime | None

    @classmethod
    def prepare(cls, sales: DataFrame) -> SalesIncrement:
        """Deduplicate bronze rows and collect their metrics in a single scan."""
        observation = Observation()
        deduplicated = silver.deduplicate_sales(
            sales, per_delivery=True, with_copies=True
        ).observe(
            observation,
            F.coalesce(F.sum(DUPLICATE_COUNT_COL), F.lit(0)).alias("bronze_rows"),
            F.min(silver.DELIVERED_AT).alias("oldest"),
            F.max(silver.DELIVERED_AT).alias("newest"),
        )
        return cls(
            materialize(silver.stamp(deduplicated.drop(DUPLICATE_COUNT_COL))),
            **observation.get,
        )

    def winners(self) -> DataFrame:
        """Return the valid rows that would remain after upserting each delivery in order."""
        valid = self.kept.filter(silver.is_valid())
        if self.oldest == self.newest:
            return valid
        has_null_id = F.col("transaction_id").isNull()
        latest = get_latest_per_key(
            valid.filter(~has_null_id), ["transaction_id"], [silver.DELIVERED_AT]
        )
        return latest.unionByName(valid.filter(has_null_id))


@dataclass(frozen=True)
class RunResult:
    """The new watermark and ``RUN_METRICS_SCHEMA`` metrics of a run that has written its tables."""

    mark: datetime
    account: dict[str, int]


def create_tables(lake: Lake) -> None:
    """Create empty silver sales and quarantine tables if they do not exist."""
    silver.get_sales_table(lake).create(
        {**silver.STORED_SALES_SCHEMA, silver.BUCKET_COLUMN: "int"}
    )
    lake.table(silver.QUARANTINE_TABLE).create(silver.STORED_SALES_SCHEMA)


def merge(lake: Lake, increment: SalesIncrement, batch_id: BatchId) -> RunResult:
    """Upsert valid rows and quarantine invalid rows, each at most once per batch.

    An invalid correction is quarantined and does not overwrite the earlier valid version.
    """

    def upsert_valid_rows() -> TableVersion:
        table = silver.get_sales_table(lake)
        updates = silver.with_bucket(increment.winners())
        return upsert_into_table(
            table, updates, ["transaction_id"], batch_id, check_keys=False
        )

    def quarantine_invalid_rows() -> TableVersion:
        invalid = increment.kept.filter(~silver.is_valid())
        return lake.table(silver.QUARANTINE_TABLE).append(invalid, batch_id)

    sales_version, quarantine_version = run_concurrently(
        lake.spark, upsert_valid_rows, quarantine_invalid_rows
    )
    metrics = {
        "new_rows": increment.bronze_rows,
        "inserted": sales_version.rows_affected - sales_version.rows_removed,
        "updated": sales_version.rows_removed,
        "quarantined": quarantine_version.rows_affected,
        "silver_rows": sales_version.row_count,
    }
    return RunResult(increment.newest, metrics)


def write_tables(lake: Lake, sales: DataFrame) -> RunResult | None:
    """Merge bronze rows past the watermark without advancing it. Return ``None`` if there are none."""
    pending = silver.get_sales_watermark(lake).rows_after(sales, bronze.INGESTED_AT)
    if pending_watermark := _get_pending_watermark(lake):
        pending = pending.filter(
            F.col(bronze.INGESTED_AT) <= timestamp_ntz_literal(pending_watermark)
        )
    increment = SalesIncrement.prepare(pending)
    if increment.newest is None:
        return None
    return merge(
        lake, increment, BatchId(_WRITER_ID, format_timestamp(increment.newest))
    )


def load_new_sales(lake: Lake, sales: DataFrame) -> None:
    """Incrementally load the bronze ``sales`` into silver and log the run.

    An interrupted run is completed first with only its original rows, as more may have arrived since.
    """
    create_tables(lake)
    if _get_pending_watermark(lake):
        _run_and_commit(lake, sales)
    _run_and_commit(lake, sales)


def _run_and_commit(lake: Lake, sales: DataFrame) -> None:
    with lake.log.failures_of(LOG_NAME), scratch_scope(lake.spark):
        result = write_tables(lake, sales)
        if result is not None:
            silver.get_sales_watermark(lake).advance(result.mark, **result.account)
    lake.log.succeeded(
        LOG_NAME,
        result.account["inserted"] + result.account["updated"] if result else 0,
    )


def _get_pending_watermark(lake: Lake) -> datetime | None:
    """Return the uncommitted watermark of a run interrupted after writing a table, if any."""
    table_names = (silver.SALES_TABLE, silver.QUARANTINE_TABLE)
    latest_position = max(
        lake.table(name).position(_WRITER_ID) or "" for name in table_names
    )
    if latest_position > format_timestamp(silver.get_sales_watermark(lake).value()):
        return datetime.fromisoformat(latest_position)
    return None


def get_run_metrics(lake: Lake) -> DataFrame:
    """Return each incremental run's watermark (``mark``) and ``RUN_METRICS_SCHEMA`` metrics."""
    return (
        silver.get_sales_watermark(lake)
        .history(RUN_METRICS_SCHEMA)
        .filter(F.col("new_rows").isNotNull())
    )


def iter_delivery_snapshots(sales: DataFrame) -> Iterator[DataFrame]:
    """Yield a snapshot of bronze sales as of each delivery, to replay the load history.

    If there are no deliveries, the empty table is yielded once.
    """
    ingestion_times = sorted(
        row[0] for row in sales.select(bronze.INGESTED_AT).distinct().collect()
    )
    for ingested_at in ingestion_times[:-1]:
        yield sales.filter(
            F.col(bronze.INGESTED_AT) <= timestamp_ntz_literal(ingested_at)
        )
    yield sales
