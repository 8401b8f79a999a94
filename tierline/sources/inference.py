"""Infer types for string columns from all of their values in a single aggregation.

Spark's built-in inference parses ``T1`` as a time, ``12d`` as a number and ``007`` as 7. Here a
value matches a type only if it is in that type's canonical format, so the cast is lossless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tierline.functions.values import first_match
from tierline.sources.columns import quoted

_INTEGER_REGEX = r"-?(0|[1-9]\d*)"
_DATE_REGEX = r"\d{4}-\d\d-\d\d"
_TIMESTAMP_REGEX = _DATE_REGEX + r"[ T]\d\d:\d\d:\d\d(\.\d{1,6})?"
# For each inferred type: the regex a value must match and the Spark type it must cast to.
_TYPE_PATTERNS = {
    "bigint": (_INTEGER_REGEX, "bigint"),
    "decimal": (_INTEGER_REGEX + r"(\.\d+)?", "double"),
    "double": (_INTEGER_REGEX + r"(\.\d+)?[eE][+-]?\d\d?", "double"),
    "boolean": ("(?i:true|false)", "boolean"),
    "date": (_DATE_REGEX, "date"),
    "timestamp_ntz": (_TIMESTAMP_REGEX, "timestamp_ntz"),
    "timestamp": (_TIMESTAMP_REGEX + r"(Z|[+-]\d\d:\d\d)", "timestamp"),
}
# The value types that each column type can represent, narrowest first.
_COMPATIBLE_TYPES = {
    "bigint": {"bigint"},
    "decimal": {"bigint", "decimal"},
    "double": {"bigint", "decimal", "double"},
    "boolean": {"boolean"},
    "date": {"date"},
    "timestamp_ntz": {"date", "timestamp_ntz"},
    "timestamp": {"timestamp"},
}
_TYPE_BITS = {
    dtype: 1 << index for index, dtype in enumerate([*_TYPE_PATTERNS, "string"])
}
_MAX_PRECISION = 38


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each column to the narrowest type that fits all its values; empty strings become null.

    A column remains a string if it is entirely null or has even one incompatible value.
    """
    columns = {name: F.nullif(F.col(quoted(name)), F.lit("")) for name in df.columns}
    profiles = df.agg(*map(_profile_column, columns.values())).first()
    column_types = zip(columns.items(), map(_infer_narrowest_type, profiles))
    return df.select(
        *(value.cast(dtype).alias(name) for (name, value), dtype in column_types)
    )


def _profile_column(value: Column) -> Column:
    # Fast path: the first character is enough to classify most free text as a string.
    is_string = ~F.substring(value, 1, 1).isin(*"-0123456789tTfF")
    type_cases = [
        (
            value.rlike(rf"\A{pattern}\z") & value.try_cast(cast_type).isNotNull(),
            _TYPE_BITS[dtype],
        )
        for dtype, (pattern, cast_type) in _TYPE_PATTERNS.items()
    ]
    type_bit = first_match(
        [(value.isNull(), 0), (is_string, _TYPE_BITS["string"]), *type_cases],
        _TYPE_BITS["string"],
    )
    integer_length = F.octet_length(F.substring_index(value, ".", 1))
    return F.struct(
        F.coalesce(F.bit_or(type_bit), F.lit(0)).alias("kinds"),
        F.max(integer_length).alias("digits"),
        F.max(F.greatest(F.octet_length(value) - integer_length - 1, F.lit(0))).alias(
            "places"
        ),
    )


def _infer_narrowest_type(found: Row) -> str:
    observed_types = {dtype for dtype, bit in _TYPE_BITS.items() if found.kinds & bit}
    candidates = (
        name
        for name, compatible in _COMPATIBLE_TYPES.items()
        if observed_types and observed_types <= compatible
    )
    if (name := next(candidates, "string")) != "decimal":
        return name
    precision = found.digits + found.places
    return (
        f"decimal({precision},{found.places})"
        if precision <= _MAX_PRECISION
        else "string"
    )
