"""Scratch storage for intermediate results in the cluster's shared checkpoint folder.

The randomly named folders created here are the only ones the library ever deletes.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.sources import files
from tierline.sources.parquet import write_new_folder

BROADCAST_MAX_ROWS = 500_000
BROADCAST_MAX_BYTES = 16 * 1024**2

_scope_folder: ContextVar[str | None] = ContextVar("scratch scope", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder set in ``spark.checkpoint.dir`` or on the SparkContext.

    It may be unset only in local mode, which falls back to a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tierline-"))
    return context.getCheckpointDir()


@lru_cache(maxsize=8)
def _get_session_folder(spark: SparkSession, parent: str) -> str:
    path = f"{parent}/tierline-{uuid4().hex}"
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def new_app_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path on shared storage, deleted only when the application exits."""
    return f"{_get_session_folder(spark, get_shared_folder(spark))}/{uuid4().hex}"


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path on shared storage, deleted when the scope or application exits."""
    scope = _scope_folder.get()
    return f"{scope}/{uuid4().hex}" if scope else new_app_scratch_folder(spark)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit so it does not accumulate in long-running jobs."""
    folder = new_scratch_folder(spark)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to shared storage and reading it back.

    This truncates the lineage, freezes nondeterministic results such as samples and generated
    IDs and, unlike caching, survives executor loss.
    """
    path = new_scratch_folder(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Lookup(NamedTuple):
    """The smaller side of a join, materialized and checked against the broadcast thresholds."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def of(cls, rows: DataFrame) -> Lookup:
        """Materialize a DataFrame and check its row count and size on disk."""
        spark = rows.sparkSession
        path = new_scratch_folder(spark)
        within_row_limit = write_new_folder(rows, path) <= BROADCAST_MAX_ROWS
        is_small = (
            within_row_limit and files.size_in_bytes(spark, path) <= BROADCAST_MAX_BYTES
        )
        return cls(spark.read.schema(rows.schema).parquet(path), is_small)

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is within the broadcast thresholds.

        A larger lookup uses a shuffle join. Because it is a plain scan rather than an aggregate,
        adaptive query execution can split skewed partitions on the other side.
        """
        return F.broadcast(self.rows) if self.is_small else self.rows
