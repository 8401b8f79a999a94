"""Tests for column expressions. All malformed and edge-case strings are synthetic."""

import csv
import io
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.building import create_df
from tests.support.comparing import values
from tierline.functions import text, times
from tierline.functions.values import (
    bucketize,
    clip,
    mean_to_cents,
    is_out_of_range,
    lookup_value,
)

few_examples = settings(max_examples=10, deadline=None, derandomize=True, database=None)


def apply_column_function(spark, func, inputs, data_type="string"):
    df = create_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return values(df.select(func(F.col("x")).alias("y")), "y")


def assert_maps(spark, func, cases, data_type="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, func, cases, data_type))) == cases
    )


@few_examples
@given(st.lists(st.text("abzABZéÉöß'-4_. \t\xa0\u3000"), min_size=20))
def test_strip_and_title_case_match_python(spark, names):
    cleaned = apply_column_function(
        spark, lambda name: text.title_case(text.strip(name)), names
    )
    assert cleaned == [name.strip().title() for name in names]


@few_examples
@given(st.lists(st.lists(st.text('a,"\\ é'), min_size=1), min_size=20))
def test_csv_parsing_round_trips_with_csv_writer(spark, records):
    output = io.StringIO()
    csv.writer(output).writerows(records)
    lines = output.getvalue().splitlines()
    assert (
        apply_column_function(
            spark, lambda x: F.transform(text.split_csv_line(x), text.unquote), lines
        )
        == records
    )


def test_numbers_are_parsed_strictly(spark):
    invalid_cases = dict.fromkeys(
        ["", "NA", "NaN", "Infinity", "1d", "0x1", "2022-23", "1\n", "٣", None]
    )
    assert_maps(
        spark,
        text.parse_int,
        {"-07": -7, "1.0": None, "2147483648": None, **invalid_cases},
    )
    assert_maps(
        spark, text.parse_double, {"30": 30.0, "-.5": -0.5, "+2.": 2.0, **invalid_cases}
    )


def test_parse_date_requires_valid_date_and_exact_format(spark):
    invalid_dates = [
        "2025-02-29",
        "2025-1-05",
        "2025-01-05 ",
        "2025-01-05T00",
        "0000-01-01",
        "2025",
    ]
    cases = {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_dates)}
    assert_maps(spark, times.parse_date, cases)


def test_timestamps_are_converted_to_utc(spark):
    cases = {
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-01-05T20:26:18Z": datetime(2025, 1, 5, 20, 26, 18),
        "2025-01-01 02:00:00+05:30": datetime(2024, 12, 31, 20, 30),
        "2025-01-31T23:45:00-00:30": datetime(2025, 2, 1, 0, 15),
        "2025-01-05 24:00:00": None,
        "2025-01-05 10:00:00+05:60": None,
        "2025-01-05 10:00:00 UTC": None,
        "2025-01-05 10:00": None,
    }
    assert_maps(spark, times.parse_utc_time, cases)


def test_default_timezone_applies_only_to_naive_timestamps(spark):
    cases = {
        "2025-07-01 14:00:00": 12,
        "2025-01-01 13:00:00": 12,
        "2025-07-01 12:00:00Z": 12,
    }
    assert_maps(
        spark, lambda x: F.hour(times.parse_utc_time(x, "Europe/Berlin")), cases
    )


def test_weeks_start_on_monday_across_year_boundary(spark):
    cases = {
        datetime(2025, 1, 5, 23, 59): datetime(2024, 12, 30),
        datetime(2025, 1, 6): datetime(2025, 1, 6),
        None: None,
    }
    assert_maps(spark, times.week_start, cases, "timestamp_ntz")


def test_clip_and_range_check_ignore_missing_values(spark):
    cases = {-1.0: 0, 7.5: 7.5, 101.0: 100, None: None}
    assert_maps(spark, lambda x: clip(x, 0, 100), cases, "double")
    actual = apply_column_function(
        spark,
        lambda x: is_out_of_range(x, 0, 1),
        [-0.1, 0, 1, 1.1, float("nan")],
        "double",
    )
    assert actual == [True, False, False, True, False]


def test_bucketize_and_lookup_value(spark):
    lower_bounds = {"mid": 5, "top": 9}
    cases = {4: "low", 5: "mid", 9: "top", None: "low"}
    assert_maps(spark, lambda x: bucketize(x, lower_bounds, "low"), cases, "int")
    assert_maps(
        spark, lambda x: lookup_value(x, {"a": 1}), {"a": 1, "A": None, None: None}
    )


@pytest.mark.parametrize(
    "amounts, mean",
    [
        (["0.01", "0.02"], Decimal("0.02")),
        (["-0.01", "-0.02", None], Decimal("-0.02")),
        (["100.00", *["0.00"] * 20_000], Decimal("0.00")),
        ([None], None),
    ],
    ids=["half up", "half down", "just below a half", "no values"],
)
def test_mean_to_cents_is_exact(spark, amounts, mean):
    decimals = [amount and Decimal(amount) for amount in amounts]
    assert apply_column_function(spark, mean_to_cents, decimals, "decimal(10,2)") == [
        mean
    ]
