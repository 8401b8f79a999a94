"""Tests for versioned tables and the Lake that resolves them by name."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.building import create_df
from tests.support.comparing import assert_rows, values
from tests.support.plans import count_files_read
from tierline import Lake
from tierline.operators.changes import delete_from_table
from tierline.sources.marks import INITIAL_WATERMARK, HighWaterMark
from tierline.sources.table import (
    FOLDER_COLUMN,
    BatchId,
    WriteMetrics,
    UnknownVersionError,
    filter_by_folders,
)


def create_failing_df(spark):
    return spark.range(8).selectExpr("if(id < 7, id, raise_error('lost')) AS id")


def test_time_travel_reads_past_versions_and_rejects_unknown_versions(spark, lake):
    table = lake.table("test.numbers")
    with pytest.raises(UnknownVersionError):
        table.read()
    table.replace(spark.range(2))
    table.replace(table.read().withColumn("id", F.col("id") + 10))
    table.append(spark.range(1))

    ids_by_version = [sorted(values(table.read(version), "id")) for version in range(3)]
    assert ids_by_version == [[0, 1], [10, 11], [0, 10, 11]]
    history_df = table.history().orderBy("version")
    assert_rows(
        history_df.drop("committed_at"),
        [(0, "WRITE", 2, 2), (1, "WRITE", 2, 2), (2, "WRITE", 1, 3)],
    )
    assert values(history_df, "committed_at") == sorted(
        values(history_df, "committed_at")
    )
    for unknown_version in (-1, 3):
        with pytest.raises(UnknownVersionError):
            table.read(unknown_version)


def test_failed_write_is_logged_and_not_committed(spark, lake):
    lake.publish("test.numbers", spark.range(2))
    with pytest.raises(PySparkException, match="lost"):
        lake.publish("test.numbers", create_failing_df(spark))

    assert lake.table("test.numbers").version().version == 0
    assert_rows(lake.read("test.numbers"), [(0,), (1,)])
    log_df = lake.log.read().select(
        "status", "row_count", F.col("error_message").contains("lost")
    )
    assert_rows(log_df, [("SUCCESS", 2, None), ("FAILED", 0, True)])


def test_task_retries_do_not_duplicate_or_miscount_rows(spark, lake):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("task lost")

    flaky_df = spark.range(0, 50_000, numPartitions=2).mapInArrow(
        fail_at_end_of_first_attempt, "id bigint"
    )
    published_df = lake.publish("test.numbers", flaky_df)
    assert lake.table("test.numbers").row_count() == 50_000
    assert_rows(
        published_df.agg(F.count("id"), F.count_distinct("id")), [(50_000, 50_000)]
    )


def test_append_matches_columns_by_name_and_evolves_schema(spark, lake):
    table = lake.table("test.wide")
    table.append(create_df(spark, "a int, b string", [(1, "x")]))
    table.append(create_df(spark, "c int, a int", [(3, 2)]))
    assert_rows(table.read(), [(1, "x", None), (2, None, 3)])
    assert table.read(0).columns == ["a", "b"]
    with pytest.raises(TypeError, match="stored as int"):
        table.append(create_df(spark, "a string", [("1",)]))


def test_append_is_idempotent_per_writer_and_batch(spark, lake):
    table = lake.table("test.numbers")
    batches = [
        BatchId("a", 0),
        BatchId("a", 0),
        BatchId("b", 0),
        BatchId("a", 1),
        BatchId("a", 0),
    ]
    assert [table.append(spark.range(1), batch).version for batch in batches] == [
        0,
        0,
        1,
        2,
        0,
    ]
    assert table.read().count() == 3


def test_special_partition_values_round_trip_and_support_pruning(spark, lake):
    partition_values = [
        None,
        "",
        "~",
        "01",
        "a/b=c",
        "{a",
        "b}",
        "%2F +",
        "é*",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    rows = [(part, date(2024, 1, 1), n) for n, part in enumerate(partition_values)]
    table = lake.table("test.parts", partition_by=["part", "day"])
    table.replace(create_df(spark, "part string, day date, n int", rows))
    delete_from_table(table, F.col("n") == 0)

    assert_rows(table.read(), rows[1:])
    assert count_files_read(table.read().filter(F.col("part") == "")) == 1
    folders = values(table.located(), FOLDER_COLUMN)
    assert sorted(folders) == sorted(values(table.data_files(), FOLDER_COLUMN))
    assert count_files_read(filter_by_folders(table.located(), folders[:2])) == 2


def test_rewrite_rejects_folders_replaced_by_concurrent_job(spark, lake):
    table = lake.table("test.numbers")
    table.replace(spark.range(3))
    stale_df = table.located()
    delete_from_table(table, F.col("id") == 0)
    with pytest.raises(RuntimeError, match="another job"):
        table.rewrite(
            values(stale_df, FOLDER_COLUMN), stale_df, WriteMetrics("COMPACT", added=0)
        )
    assert_rows(table.read(), [(1,), (2,)])


def test_unused_folders_excludes_folders_referenced_by_retained_versions(spark, lake):
    table = lake.table("test.parts", partition_by=["part"])
    table.replace(create_df(spark, "n int, part string", [(1, "a"), (2, "b")]))
    delete_from_table(table, F.col("n") == 1)
    assert [Path(folder).name for folder in table.unused_folders(keep_versions=1)] == [
        "part=a"
    ]
    assert table.unused_folders(keep_versions=2) == []


def test_lake_can_be_reopened_and_queried_with_sql(spark, lake):
    lake.publish("gold.numbers", spark.range(3))
    lake.table("bronze.empty").create({"n": "int"})
    reopened_lake = Lake(spark.newSession(), lake.root)
    assert reopened_lake.table_names() == ["bronze.empty", "gold.numbers"]
    reopened_lake.create_views()
    assert reopened_lake.spark.sql("SELECT sum(id) FROM gold_numbers").first()[0] == 3


def test_journal_rejects_second_write_to_same_entry(lake):
    journal = lake.journal("state")
    journal.add({"by": "first"}, 0)
    with pytest.raises(FileExistsError):
        journal.add({"by": "second"}, 0)
    assert (journal.size(), journal.last()) == (1, {"by": "first"})


def test_watermark_is_exclusive_and_monotonic(spark, lake):
    watermark = HighWaterMark(lake.journal("mark"))
    noon = datetime(2025, 1, 1, 12)
    assert watermark.value() == INITIAL_WATERMARK
    watermark.advance(noon)
    watermark.advance(noon.replace(hour=11))
    just_after_noon = noon.replace(microsecond=1)
    df = create_df(spark, "at timestamp_ntz", [(noon,), (just_after_noon,)])
    assert_rows(watermark.rows_after(df, "at"), [(just_after_noon,)])
