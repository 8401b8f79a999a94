"""Tests for table updates, deletes and upserts, and for incrementally refreshed totals."""

import shutil

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support.building import create_df
from tests.support.comparing import assert_rows
from tierline.operators import changes
from tierline.operators.totals import refresh_totals
from tierline.sources import scratch
from tierline.sources.table import BatchId

SCHEMA = "id int, amount int, part string"
ROWS = [(1, 10, "a"), (2, None, "a"), (3, 30, "b"), (None, 40, None)]


@pytest.fixture
def table(spark, lake):
    target = lake.table("test.rows", partition_by=["part"])
    target.replace(create_df(spark, SCHEMA, ROWS))
    return target


def get_partition_files(table, partition):
    return {path for path in table.read().inputFiles() if f"part={partition}/" in path}


def assert_table_rows(table, expected):
    assert_rows(table.read(), expected)
    assert table.row_count() == len(expected)


def test_assignments_use_pre_update_values(spark):
    pairs = create_df(spark, "a int, b int", [(1, 2), (None, 3)])
    swapped = changes.update_where(
        pairs, F.col("a") == 1, {"a": F.col("b"), "b": F.col("a")}
    )
    assert_rows(swapped, [(2, 1), (None, 3)])


def test_update_rewrites_only_affected_partitions_and_can_move_rows(table):
    unaffected_files = get_partition_files(table, "b")
    version = changes.update_table(table, F.col("amount") == 10, {"part": F.lit("c")})
    assert (version.operation, version.rows_affected) == ("UPDATE", 1)
    assert_table_rows(table, [(1, 10, "c"), *ROWS[1:]])
    assert get_partition_files(table, "b") == unaffected_files
    assert_rows(table.read(0), ROWS)
    assert_rows(changes.diff_versions(table, 0, 1), [(1, 10, "a", -1), (1, 10, "c", 1)])


def test_delete_keeps_null_predicate_rows_and_commits_without_matches(table):
    assert changes.delete_from_table(table, F.col("amount") < 35).rows_affected == 2
    noop_version = changes.delete_from_table(table, F.col("amount") < 35)
    assert (noop_version.version, noop_version.rows_affected) == (2, 0)
    assert_table_rows(table, [ROWS[1], ROWS[3]])


def test_overwrite_clears_matching_partitions_without_new_rows(spark, table):
    changes.overwrite_partitions(
        table, F.col("part") < "c", create_df(spark, SCHEMA, [(9, 9, "b")])
    )
    assert_table_rows(table, [(9, 9, "b"), ROWS[3]])
    with pytest.raises(AnalysisException):
        changes.overwrite_partitions(
            table, F.col("amount") == 9, create_df(spark, SCHEMA, [])
        )


@pytest.mark.parametrize(
    "broadcast_rows", [100, 0], ids=["few matches", "many matches"]
)
def test_upsert_replaces_matches_and_inserts_null_keys(
    spark, table, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(scratch, "BROADCAST_MAX_ROWS", broadcast_rows)
    unaffected_files = get_partition_files(table, "b")
    source_rows = [(1, 11, "c"), (7, 70, "c"), (None, 1, "c"), (None, 1, "c")]
    for _ in range(2):
        version = changes.upsert_into_table(
            table, create_df(spark, SCHEMA, source_rows), ["id"], BatchId("feed", 1)
        )
        assert (version.version, version.rows_affected, version.rows_removed) == (
            1,
            4,
            1,
        )
    assert_table_rows(table, [*ROWS[1:], *source_rows])
    assert get_partition_files(table, "b") == unaffected_files


def test_difference_across_upserts_excludes_unchanged_rows(spark, table):
    for source_rows in ([(1, 11, "a")], [(7, 70, "b")]):
        changes.upsert_into_table(table, create_df(spark, SCHEMA, source_rows), ["id"])
    removed, added = table.difference(0, 2)
    assert_rows(removed, [(1, 10, "a")])
    assert_rows(added, [(1, 11, "a"), (7, 70, "b")])


def test_upsert_rejects_duplicate_source_keys(spark, table):
    with pytest.raises(ValueError, match="several rows"):
        changes.upsert_into_table(
            table, create_df(spark, SCHEMA, [(5, 1, "a"), (5, 2, "a")]), ["id"]
        )
    assert table.version().version == 0


def test_upsert_latest_replaces_only_older_rows(spark, table):
    source_df = create_df(
        spark, SCHEMA, [(1, 9, "c"), (3, 31, "c"), (None, 41, "c"), (8, 0, "c")]
    )
    changes.upsert_latest_into_table(table, source_df, ["id"], ["amount"])
    assert_table_rows(table, [*ROWS[:2], (3, 31, "c"), (None, 41, "c"), (8, 0, "c")])


def test_refresh_totals_handles_skipped_refreshes_and_expired_versions(
    spark, lake, table
):
    def refresh():
        totals = lake.table("test.totals")
        return refresh_totals(
            totals, table, {"part": F.col("part")}, {"sum": F.col("amount")}
        )

    assert_rows(refresh(), [("a", 2, 10), ("b", 1, 30), (None, 1, 40)])
    changes.upsert_into_table(table, create_df(spark, SCHEMA, [(3, 5, "a")]), ["id"])
    changes.delete_from_table(table, F.col("id") == 1)
    for _ in range(2):
        assert_rows(refresh(), [("a", 2, 5), (None, 1, 40)])

    changes.delete_from_table(table, F.col("id") == 3)
    changes.delete_from_table(table, F.col("amount") == 40)
    for folder in table.unused_folders(keep_versions=2):
        shutil.rmtree(folder)
    assert_rows(refresh(), [("a", 1, 0)])
