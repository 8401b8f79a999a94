"""Helpers for running vectorised code on executors in bounded-size chunks."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import Iterator
from uuid import uuid4
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierline.llm.columns import add_struct_fields
from tierline.sources import files
from tierline.sources.columns import Columns, to_ddl
from tierline.sources.scratch import new_app_scratch_folder

Batches = Iterator[pa.RecordBatch]

# Small enough for a chunk's temporary arrays to fit in the CPU cache.
CHUNK_SIZE = 2**17

_ROW_OVERHEAD = 32


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert non-null Arrow strings to Python strings, replacing invalid UTF-8 with U+FFFD."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [str(text, "utf-8", "replace") for text in encoded]


def chunk_slices(values: pa.Array, chunk_size: int = CHUNK_SIZE) -> list[slice]:
    """Slice non-null strings or lists into chunks of about ``chunk_size`` bytes or elements."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return slice_by_weight(length_func(values).to_numpy() + _ROW_OVERHEAD, chunk_size)


def slice_by_weight(weights: np.ndarray, chunk_size: int) -> list[slice]:
    """Slice rows into chunks whose total weight, excluding the last row, is below ``chunk_size``."""
    start_offsets = np.cumsum(weights, dtype=np.int64) - weights
    starts = np.flatnonzero(np.diff(start_offsets // chunk_size, prepend=-1))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(weights)])]


def add_computed_columns(
    df: DataFrame,
    input_col: Column,
    output_columns: Columns,
    func: Callable[[pa.Array], Sequence],
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add columns by applying ``func`` to each chunk of a string or array column.

    ``func`` returns one sequence per output column. Only ``input_col`` is sent to Python workers.
    """
    _distribute_package(df.sparkSession.sparkContext)
    schema = StructType.fromDDL(to_ddl(output_columns))
    fields = list(to_arrow_schema(schema))

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _with_arrow_memory_release(batches):
            for chunk in chunk_slices(batch, chunk_size):
                columns = zip(func(batch[chunk]), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so the optimizer doesn't rerun it for a filter on its result.
    compute_udf = F.arrow_udf(compute_batches, schema).asNondeterministic()
    return add_struct_fields(df, compute_udf(input_col), output_columns)


def map_partitions(
    df: DataFrame,
    output_columns: Columns,
    func: Callable[[Batches], Iterable[Sequence]],
) -> DataFrame:
    """Apply ``func`` to each partition. Each batch it yields has one sequence per output column."""
    _distribute_package(df.sparkSession.sparkContext)
    schema = StructType.fromDDL(to_ddl(output_columns))
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Batches) -> Batches:
        for values in _with_arrow_memory_release(func(batches)):
            yield pa.record_batch(list(values), schema=arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _with_arrow_memory_release(batches: Iterable) -> Iterator:
    """Yield all batches, then release unused Arrow memory that an idle worker would retain."""
    yield from batches
    pa.default_memory_pool().release_unused()


@lru_cache(maxsize=1)
def _distribute_package(context: SparkContext) -> None:
    """Ship this package to the executors, so that it doesn't need to be installed there."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # Already running from an archive submitted with the application.
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for path in sorted(package_dir.rglob("*.py")):
            archive.write(path, path.relative_to(package_dir.parent))
    spark = SparkSession.active()
    scratch_dir = new_app_scratch_folder(spark)
    zip_name = f"{package_dir.name}-{uuid4().hex}.zip"
    files.create_file(spark, scratch_dir, zip_name, buffer.getvalue())
    context.addPyFile(f"{scratch_dir}/{zip_name}")
