"""Tests for reading lake tables through catalog views."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import functions as F

from tests.support.building import create_df
from tests.support.comparing import assert_rows
from tests.support.plans import count_files_read
from tierline import Lake
from tierline.operators.changes import delete_from_table
from tierline.sources.catalog import build_inventory

SCHEMA = "part string, n int, at timestamp_ntz"
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 0, 1)
PARTITION_VALUES = ["007", "", None, "it's a/b=c\\ 100%+ ${x}", "gone"]
ROWS = [(part, n, DST_GAP_TIMESTAMP) for n, part in enumerate(PARTITION_VALUES)]


def test_catalog_view_reads_latest_version_across_sessions(spark, tmp_path):
    lake = replace(Lake.scratch(spark, in_catalog=True), root=str(tmp_path / "my lake"))
    table = lake.table("test.rows", ["part", "at"])
    view_name = f"{lake.catalog_prefix}test.rows"
    reader_session = spark.newSession()
    table.create(dict(create_df(spark, SCHEMA, []).dtypes))
    assert_rows(reader_session.table(view_name), [])
    table.append(create_df(spark, SCHEMA, ROWS))
    assert_rows(reader_session.table(view_name), ROWS)

    delete_from_table(table, F.col("part") == "gone")
    table.append(create_df(spark, "part string, more int", [("new", 1)]))
    expected = [*((*row, None) for row in ROWS[:-1]), ("new", None, None, 1)]
    assert_rows(reader_session.table(view_name), expected)
    assert count_files_read(spark.table(view_name).filter("part = '007'")) == 1
    assert len(lake.database("lake_files").table_names()) == 1


def test_register_adds_existing_tables_to_catalog_inventory(spark, lake):
    lake.publish("gold.rows", create_df(spark, SCHEMA, ROWS))
    reopened_lake = replace(Lake.scratch(spark, in_catalog=True), root=lake.root)
    reopened_lake.register()
    reopened_lake.database("silver").create()
    prefix = reopened_lake.catalog_prefix
    assert_rows(
        build_inventory(spark, f"{prefix}g*|{prefix}silver"),
        [(f"{prefix}gold", "rows", len(ROWS)), (f"{prefix}silver", None, None)],
    )
