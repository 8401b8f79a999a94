"""The audit log of job runs."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tierline.functions.times import format_timestamp, utc_now
from tierline.sources import files
from tierline.sources.columns import to_ddl, create_empty_df
from tierline.sources.table import TableVersion

SUCCESS = "SUCCESS"
FAILED = "FAILED"

LOG_ENTRY_SCHEMA = {
    "run_id": "string",
    "table_name": "string",
    "status": "string",
    "processing_time": "timestamp_ntz",
    "row_count": "bigint",
    "error_message": "string",
}


@dataclass(frozen=True)
class RunLog:
    """A log with one small JSON file per entry, so it works even when Spark jobs cannot run."""

    spark: SparkSession
    folder: str

    def succeeded(self, table_name: str, row_count: int) -> None:
        """Log a successful run."""
        self._add(table_name, SUCCESS, row_count, None)

    def failed(self, table_name: str, error_message: str) -> None:
        """Log a failed run with a row count of zero."""
        self._add(table_name, FAILED, 0, error_message)

    @contextmanager
    def failures_of(self, table_name: str) -> Iterator[None]:
        """Log and re-raise any exception raised in the block."""
        try:
            yield
        except Exception as error:
            self.failed(table_name, str(error))
            raise

    def record(
        self, table_name: str, write_fn: Callable[[], TableVersion]
    ) -> TableVersion:
        """Run a write and log its outcome. Exceptions are logged and re-raised."""
        with self.failures_of(table_name):
            version = write_fn()
        self.succeeded(table_name, version.rows_affected)
        return version

    def read(self) -> DataFrame:
        """Return all log entries."""
        if not files.count(self.spark, self.folder, "*.json"):
            return create_empty_df(self.spark, LOG_ENTRY_SCHEMA)
        return self.spark.read.schema(to_ddl(LOG_ENTRY_SCHEMA)).json(self.folder)

    def _add(
        self, table_name: str, status: str, row_count: int, error: str | None
    ) -> None:
        run_id = str(uuid4())
        values = (
            run_id,
            table_name,
            status,
            format_timestamp(utc_now()),
            row_count,
            error,
        )
        entry = json.dumps(dict(zip(LOG_ENTRY_SCHEMA, values, strict=True)))
        files.create_text_file(self.spark, self.folder, f"{run_id}.json", entry)
