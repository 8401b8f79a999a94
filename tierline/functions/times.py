"""Date and time helpers. Timestamps are UTC ``timestamp_ntz``, regardless of session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_UTC_OFFSET_PATTERN = r"[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_LOCAL_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def format_timestamp(timestamp: datetime) -> str:
    """Format a timestamp as a fixed-width ISO 8601 string that sorts chronologically."""
    return timestamp.isoformat(timespec="microseconds")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; plain ``lit`` would apply the system time zone."""
    return F.lit(format_timestamp(timestamp)).cast("timestamp_ntz")


def parse_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for other formats and invalid dates."""
    return F.when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_utc_time(text: Column, default_zone: str = "UTC") -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp and convert it to UTC.

    Also accepts a ``T`` separator and a trailing ``Z`` or offset such as ``+05:30``. Without a
    suffix, ``default_zone`` is assumed. Returns null for other formats and invalid timestamps.
    """
    local_ts = F.substring(text, 1, _LOCAL_TIMESTAMP_LENGTH).try_cast("timestamp_ntz")
    # Applying the offset arithmetically is three times faster than a time zone lookup.
    hours, minutes = (F.substring(text, start, 2).try_cast("int") for start in (-5, -2))
    sign = F.when(
        F.substring(text, _LOCAL_TIMESTAMP_LENGTH + 1, 1) == "-", -1
    ).otherwise(1)
    offset = F.expr("INTERVAL 1 MINUTE") * (sign * (hours * 60 + minutes))
    suffix_length = F.octet_length(text) - _LOCAL_TIMESTAMP_LENGTH
    utc_ts = (
        F.when(suffix_length == 0, to_utc(local_ts, default_zone))
        .when(suffix_length == len("Z"), local_ts)
        .otherwise(local_ts - offset)
    )
    return F.when(
        text.rlike(
            rf"^{_DATE_PATTERN}[ T]{_TIME_PATTERN}(?:Z|{_UTC_OFFSET_PATTERN})?\z"
        ),
        utc_ts,
    )


def to_utc(local_ts: Column, zone: str) -> Column:
    """Convert a wall-clock time in a zone such as ``Europe/Berlin`` to UTC."""
    return (
        local_ts
        if zone == "UTC"
        else F.convert_timezone(F.lit(zone), F.lit("UTC"), local_ts)
    )


def week_start(time: Column) -> Column:
    """Truncate a timestamp to the start of its week (Monday 00:00)."""
    return F.trunc(time.cast("date"), "week").cast("timestamp_ntz")
