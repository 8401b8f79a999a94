"""Helpers for reading an operator's input column and adding its output columns."""

from __future__ import annotations

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(column_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def add_struct_fields(
    df: DataFrame, struct: Column, field_names: Iterable[str]
) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns in ``field_names``."""
    temp_col = f"_{uuid4().hex}"
    struct_df = df.select("*", struct.alias(temp_col)).drop(*field_names)
    return struct_df.select("*", f"{temp_col}.*").drop(temp_col)
