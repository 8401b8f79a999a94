"""Create small DataFrames from in-memory records."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tierline.sources.columns import Columns, conform_to_schema


def from_records(spark: SparkSession, data: Any, schema: Columns) -> DataFrame:
    """Create a DataFrame from a record, a list of records, a dict of lists or a pandas DataFrame.

    Fields are matched by name and cast to the declared types; missing fields and NaN become null.
    Raises ``TypeError`` for unsupported input and ``ValueError`` for fields not in the schema.
    """
    records = _as_records(data)
    unknown_fields = sorted(
        {name for record in records for name in record} - set(schema)
    )
    if unknown_fields:
        raise ValueError(f"unknown fields: {', '.join(unknown_fields)}")
    string_arrays = {
        name: pa.array([_as_text(record.get(name)) for record in records], pa.string())
        for name in schema
    }
    return conform_to_schema(spark.createDataFrame(pa.table(string_arrays)), schema)


def _as_records(data: Any) -> list[Mapping[str, Any]]:
    if isinstance(data, pd.DataFrame):
        return data.to_dict("records")
    if isinstance(data, list) and all(isinstance(record, Mapping) for record in data):
        return data
    if not isinstance(data, Mapping):
        raise TypeError(f"cannot read records from {type(data).__name__}")
    if data and all(isinstance(values, (list, tuple)) for values in data.values()):
        return [dict(zip(data, row)) for row in zip(*data.values(), strict=True)]
    return [data]


def _as_text(value: Any) -> str | None:
    if not pd.api.types.is_scalar(value):
        raise TypeError(f"a field holds one value, not {type(value).__name__}")
    if pd.isna(value):
        return None
    # pandas upcasts integer columns with missing values to float.
    return str(int(value) if isinstance(value, float) and value.is_integer() else value)
