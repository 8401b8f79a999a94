"""Persistent high-water marks for incremental loads."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.times import timestamp_ntz_literal, format_timestamp
from tierline.sources.columns import Columns
from tierline.sources.journal import Journal

INITIAL_WATERMARK = datetime(1900, 1, 1)


@dataclass(frozen=True)
class HighWaterMark:
    """The ingestion time up to which a target table has been loaded. It never decreases."""

    journal: Journal

    def value(self) -> datetime:
        """Return the current watermark, or ``INITIAL_WATERMARK`` if none is stored."""
        record = self.journal.last()
        return datetime.fromisoformat(record["mark"]) if record else INITIAL_WATERMARK

    def rows_after(self, df: DataFrame, column: str) -> DataFrame:
        """Filter to rows strictly after the watermark. Supports predicate pushdown."""
        return df.filter(F.col(column) > timestamp_ntz_literal(self.value()))

    def advance(self, mark: datetime, **metrics: int) -> None:
        """Advance the watermark if ``mark`` is later, storing run metrics in the same record."""
        if mark > self.value():
            self.journal.add({"mark": format_timestamp(mark), **metrics})

    def history(self, metrics_schema: Columns) -> DataFrame:
        """Return every recorded ``mark`` with the requested metrics from its run."""
        return self.journal.read({"mark": "timestamp_ntz", **metrics_schema})
