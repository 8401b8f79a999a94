"""Tests for the catalog, JDBC and shared scratch storage."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support.building import create_df
from tests.support.comparing import assert_rows
from tierline.sources import scratch
from tierline.sources.catalog import Database
from tierline.steps import run_concurrently


def test_catalog_create_is_idempotent_and_load_matches_columns_by_name(spark):
    database = Database.scratch(spark)
    schemas = {"items": {"n": "int", "text": "string"}}
    with pytest.raises(LookupError, match="no database"):
        database.require()
    database.create(schemas)
    database.load("items", create_df(spark, "text string, n int", [("gone", 0)]))
    database.load("items", create_df(spark, "text string, n bigint", [("a", 1)]))
    database.load(
        "items", create_df(spark, "n int, text string", [(2, "b")]), append=True
    )
    database.create(schemas)

    assert_rows(database.read("items"), [(1, "a"), (2, "b")])
    assert_rows(
        database.list_columns(),
        [("items", "n", 1, "int"), ("items", "text", 2, "string")],
    )
    with pytest.raises(LookupError, match="absent"):
        database.require("items", "absent")


def test_replacing_partitioned_table_drops_old_partitions(spark):
    database = Database.scratch(spark)
    schema = "n int, part string, day date"
    rows = [(1, "", date(2024, 1, 1)), (2, None, None), (3, "a/b=+", None)]
    database.replace(
        "items", create_df(spark, schema, [(0, "old", None)]), ["part", "day"]
    )
    database.replace("items", create_df(spark, schema, rows), ["part", "day"])
    assert_rows(database.read("items"), rows)
    assert_rows(database.list_partitions("items"), [row[1:] for row in rows])


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = scratch.materialize(spark.range(3))
    shared_dir = scratch.get_shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in path for path in materialized_df.inputFiles())
    assert materialized_df.count() == 3


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def write_scratch_file():
        return Path(urlparse(scratch.materialize(spark.range(1)).inputFiles()[0]).path)

    unscoped_path = write_scratch_file()
    with scratch.scratch_scope(spark):
        scoped_paths = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
        assert all(path.exists() for path in scoped_paths)
    assert unscoped_path.exists() and not any(path.exists() for path in scoped_paths)
