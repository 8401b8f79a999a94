"""Tests for reading CSV, JSON, uploads and in-memory records. All test data is synthetic."""

from decimal import Decimal

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from tests.support.building import write_lines
from tests.support.comparing import assert_rows, values
from tierline.sources.columns import MissingColumnsError
from tierline.sources.delimited import create_csv_view, infer_csv, read_csv
from tierline.sources.landing import Feed
from tierline.sources.records import from_records

COLUMNS = {"n": "int", "text": "string"}


def test_read_csv_preserves_string_values(spark, tmp_path):
    lines = ("n,text", "1, é\\ ", '2,"a,""b""\r\nc"', '3,""', "4,", ",#")
    path = write_lines(tmp_path / "a.csv", *lines)
    expected = [(1, " é\\ "), (2, 'a,"b"\r\nc'), (3, ""), (4, None), (None, "#")]
    assert_rows(read_csv(spark, path, COLUMNS), expected)


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    first_path = write_lines(tmp_path / "a.csv", "n,text", "1,a")
    second_path = write_lines(tmp_path / "b.csv", "\ufefftext,extra,n\r", "b,x,2\r")
    assert_rows(
        read_csv(spark, [first_path, second_path], COLUMNS), [(1, "a"), (2, "b")]
    )
    with pytest.raises(Exception, match="header does not conform|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), COLUMNS).collect()


def test_read_csv_raises_on_invalid_input(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_csv(spark, str(tmp_path / "absent.csv"), COLUMNS)
    with pytest.raises(MissingColumnsError, match="text"):
        read_csv(spark, write_lines(tmp_path / "narrow.csv", "n", "1"), COLUMNS)
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_csv(
            spark, write_lines(tmp_path / "typo.csv", "n,text", "one,a"), COLUMNS
        ).collect()


def test_csv_supports_schema_inference_and_sql_views(spark, tmp_path):
    path = write_lines(tmp_path / "a.csv", "n,text", "10,a", "9,b")
    assert dict(infer_csv(spark, path).dtypes) == {"n": "bigint", "text": "string"}
    create_csv_view(spark, "in_place", path, COLUMNS)
    assert_rows(spark.sql("SELECT text FROM in_place WHERE n > 9"), [("a",)])


def test_schema_inference_falls_back_to_string_on_any_incompatible_value(
    spark, tmp_path
):
    columns = {
        "whole": ("-7", '""', "bigint"),
        "unit.price": ("7", "12.50", "decimal(4,2)"),
        "tiny": ("0.5", "1e-9", "double"),
        "flag": ("true", "FALSE", "boolean"),
        "day": ("2025-02-28", "", "date"),
        "time": ("2025-03-09 02:30:00", "2025-01-01T00:00:00.5", "timestamp_ntz"),
        "no_day": ("2025-02-28", "2025-02-30", "string"),
        "code": ("12", "007", "string"),
        "suffix": ("12", "12d", "string"),
        "padded": ("12", " 12", "string"),
        "blank": ("", "", "string"),
    }
    first_row, second_row, expected_types = zip(*columns.values())
    write_lines(tmp_path / "a.csv", ",".join(columns), ",".join(first_row))
    write_lines(
        tmp_path / "b.csv", ",".join([*columns, "new"]), ",".join([*second_row, "x"])
    )
    df = infer_csv(spark, str(tmp_path))
    assert df.dtypes == [*zip(columns, expected_types), ("new", "string")]
    assert_rows(
        df.select("whole", "code", "padded"), [(-7, "12", "12"), (None, "007", " 12")]
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        infer_csv(spark, str(tmp_path / "absent.csv"))


def test_feed_reads_only_requested_batches(spark, tmp_path):
    feed = Feed("items", "json", COLUMNS)
    landing_dir = str(tmp_path)
    write_lines(feed.path(landing_dir, "1"), '[{"text": "a", "n": 1},', '{"n": 2}]')
    write_lines(f"{feed.path(landing_dir, '2')}/part-0", '[{"n": 3, "text": null}]')
    write_lines(feed.path(landing_dir, "3"), '[{"n": 4}]')
    write_lines(feed.path(landing_dir, "4"), "[]")
    write_lines(feed.path(landing_dir, "5"), "deliberately not JSON")

    assert feed.stamps(spark, landing_dir) == ["1", "2", "3", "4", "5"]
    df = feed.read(spark, landing_dir, ["1", "2", "4"])
    assert_rows(df, [(1, "a", "1"), (2, None, "1"), (3, None, "2")])
    assert feed.incomplete(
        "1234", feed.describe_files(spark, landing_dir, "1234").collect()
    ) == ["3"]


def test_feed_validates_and_reads_each_file_using_its_own_header(spark, tmp_path):
    feed = Feed("items", "csv", COLUMNS)
    landing_dir = str(tmp_path)
    for stamp, header in (("1", "text,more,n"), ("2", "n,more,other")):
        write_lines(f"{feed.path(landing_dir, stamp)}/a", "n,text", "1,a")
        write_lines(f"{feed.path(landing_dir, stamp)}/b [copy]+", header, "2,3,4")
    write_lines(feed.path(landing_dir, "3"))

    file_metadata = feed.describe_files(spark, landing_dir, "123").collect()
    assert feed.incomplete("123", file_metadata) == ["2", "3"]
    assert_rows(
        feed.read(spark, landing_dir, "1"), [(1, "a", None, "1"), (4, "2", "3", "1")]
    )
    with pytest.raises(MissingColumnsError, match="items 2"):
        feed.read(spark, landing_dir, "12")


@pytest.mark.parametrize(
    "file_format, header, record",
    [("csv", ["n,text"], '%d,"a,b"'), ("json", [], '{"n": %d, "text": "a,b"}')],
)
def test_line_delimited_file_is_split_across_partitions(
    spark, tmp_path, configure, file_format, header, record
):
    configure("spark.sql.files.maxPartitionBytes", 4000)
    feed = Feed("items", file_format, COLUMNS, single_line=True)
    landing_dir = str(tmp_path)
    write_lines(
        feed.path(landing_dir, "1"), *header, *(record % n for n in range(2000))
    )
    df = feed.read(spark, landing_dir, ["1"])
    assert df.rdd.getNumPartitions() >= 4
    assert_rows(df, [(n, "a,b", "1") for n in range(2000)])


@pytest.mark.parametrize(
    "data",
    [
        [{"n": 1, "price": 4.5}, {"price": "7.25"}],
        {"price": [4.5, Decimal("7.25")], "n": [1, None]},
        pd.DataFrame({"n": [1, None], "price": [4.5, 7.25]}),
    ],
    ids=["records", "columns", "pandas"],
)
def test_from_records_casts_to_declared_schema(spark, data):
    df = from_records(spark, data, {**COLUMNS, "price": "decimal(4,2)"})
    assert_rows(df, [(1, None, Decimal("4.50")), (None, None, Decimal("7.25"))])


def test_from_records_treats_string_value_as_scalar(spark):
    assert values(from_records(spark, {"text": "abc"}, COLUMNS), "text") == ["abc"]


@pytest.mark.parametrize(
    "data, error",
    [
        ("n,text", TypeError),
        ([(1, "a")], TypeError),
        ({"n": [1, 2], "text": "a"}, TypeError),
        ({"n": [1, 2], "text": ["a"]}, ValueError),
        ({"unknown": 1}, ValueError),
    ],
    ids=str,
)
def test_from_records_rejects_invalid_input(spark, data, error):
    with pytest.raises(error):
        from_records(spark, data, COLUMNS)
