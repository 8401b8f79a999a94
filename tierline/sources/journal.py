"""An append-only journal stored as a folder of sequentially numbered JSON records."""

from __future__ import annotations

import json
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tierline.sources import files
from tierline.sources.columns import Columns, to_ddl, create_empty_df

Record = dict[str, Any]


@dataclass(frozen=True)
class Journal:
    """Durable job state: table versions, high-water marks, warehouse releases.

    A job writes its data, then appends a record to commit it. Data with no record is uncommitted.
    """

    spark: SparkSession
    folder: str

    def size(self) -> int:
        """Count the records, numbered from 0, using exponential search to avoid a file listing."""

        def is_missing(index: int) -> bool:
            return not files.exists(self.spark, f"{self.folder}/{_file_name(index)}")

        low, high = 0, 0
        while not is_missing(high):
            low, high = high + 1, 2 * high + 1
        return bisect_left(range(high), True, low, key=is_missing)

    def get(self, index: int) -> Record:
        """Read the record at ``index``."""
        return json.loads(
            files.read_text(self.spark, f"{self.folder}/{_file_name(index)}")
        )

    def last(self) -> Record | None:
        """Return the latest record, or ``None`` if the journal is empty."""
        size = self.size()
        return self.get(size - 1) if size else None

    def add(self, record: Record, index: int | None = None) -> None:
        """Append a record. Pass its expected ``index`` to fail on a concurrent write conflict."""
        name = _file_name(self.size() if index is None else index)
        files.create_text_file(self.spark, self.folder, name, json.dumps(record))

    def read(self, schema: Columns) -> DataFrame:
        """Read all records into a DataFrame with the given schema."""
        if not self.size():
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(to_ddl(schema)).json(self.folder)


def _file_name(index: int) -> str:
    return f"{index:010d}.json"
