"""Tests that streams retain late data and replay micro-batches without data loss or duplicates."""

import shutil
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.comparing import assert_rows
from tests.support.landings import (
    write_rides,
    write_sales_batch,
    write_shop_day,
    make_order,
    sale,
)
from tierline.plans.retail import bronze, gold, silver
from tierline.plans.shop import staging
from tierline.plans.taxi import tables
from tierline.sources.delimited import read_csv
from tierline.streaming import batches, retail, shop, taxi
from tierline.streaming.batches import start_stream, await_streams


@contextmanager
def crashing_after_writes(module):
    """Fail each micro-batch after its tables are written, but before the checkpoint commit."""

    def start_crashing_stream(lake, name, stream_df, write_batch, *args, **kwargs):
        def write_then_crash(batch_df, batch):
            write_batch(batch_df, batch)
            raise OSError("crashed")

        return start_stream(lake, name, stream_df, write_then_crash, *args, **kwargs)

    with patch.object(module, "start_stream", start_crashing_stream):
        with pytest.raises(StreamingQueryException, match="crashed"):
            yield


def test_sales_stream_upserts_and_quarantines_after_crash(spark, lake, tmp_path):
    write_sales_batch(
        tmp_path,
        2,
        sale("T1"),
        sale("T2", store="S2"),
        sale(""),
        sale("T3", quantity=0),
    )
    stores_df = read_csv(
        spark, str(tmp_path / bronze.STORES_FILE), bronze.STORES_SCHEMA
    )
    with crashing_after_writes(retail):
        await_streams(retail.start_sales_upsert(lake, str(tmp_path), stores_df))

    write_sales_batch(
        tmp_path, 3, sale("T2", quantity=2), sale("T1", quantity=5), sale("")
    )
    write_sales_batch(tmp_path, 4, sale("T2", quantity=-1), sale("T1", quantity=3))
    await_streams(retail.start_sales_upsert(lake, str(tmp_path), stores_df))

    sales_df, quarantine_df = (
        lake.read(name).select("transaction_id", "quantity")
        for name in (silver.SALES_TABLE, silver.QUARANTINE_TABLE)
    )
    assert_rows(sales_df, [("T1", 3), ("T2", 2), (None, 1), (None, 1)])
    assert_rows(quarantine_df, [("T3", 0), ("T2", -1)])
    revenue_df = lake.read(gold.STORE_REVENUE.table_name)
    assert_rows(revenue_df, [("S1", "One", "N", "DE", Decimal("70.00"), 2)])


def test_staging_streams_ingest_files_exactly_once_including_late_arrivals(
    lake, tmp_path
):
    await_streams(*shop.start_staging(lake, str(tmp_path)))
    later_day = write_shop_day(tmp_path, 9, [make_order(), make_order()])
    with crashing_after_writes(shop):
        await_streams(*shop.start_staging(lake, str(tmp_path)))

    earlier_day = write_shop_day(tmp_path, 1, orders=None)
    await_streams(*shop.start_staging(lake, str(tmp_path)))
    assert_rows(
        staging.summarize_readiness(staging.read_all(lake)),
        [
            (earlier_day, 1, 1, 0, None, False),
            (later_day, 1, 1, 2, Decimal("9.90"), True),
        ],
    )


def test_stale_order_version_does_not_overwrite_latest(lake, tmp_path):
    first_day = write_shop_day(
        tmp_path, 1, [make_order("O1", 12), make_order("O2", 9), make_order(None, 9)]
    )
    with crashing_after_writes(shop):
        await_streams(shop.start_current_orders(lake, str(tmp_path)))

    updates = [
        make_order("O1", 11),
        make_order("O1", 13, quantity=0),
        make_order("O2", None),
        make_order(None, 10),
    ]
    second_day = write_shop_day(tmp_path, 2, updates)
    await_streams(shop.start_current_orders(lake, str(tmp_path)))
    assert_rows(
        shop.current_orders(lake).selectExpr(
            "order_id", "hour(order_timestamp_utc)", "file_date"
        ),
        [("O1", 12, first_day), ("O2", None, second_day), (None, 10, second_day)],
    )


def test_late_rides_are_flagged_and_update_weekly_stats(lake, tmp_path):
    landing_dir = tmp_path / "rides"
    start_functions = (taxi.start_flagged_rides, taxi.start_weekly_stats)
    write_rides(landing_dir / "a.csv", (1, 6, "20.00", 1, 1), (2, 27, "5.00", 1, 1))
    for start in start_functions:
        with crashing_after_writes(taxi):
            await_streams(start(lake, str(landing_dir)))

    write_rides(landing_dir / "late.csv", (3, 7, "0.01", 2, 0))
    await_streams(*(start(lake, str(landing_dir)) for start in start_functions))
    assert_rows(
        lake.read(tables.FLAGGED_TABLE).select("id", "flag_reason"),
        [(1, "High Fare"), (3, "Invalid Passenger Count")],
    )
    assert_rows(
        lake.read(tables.WEEKLY_TABLE).drop("avg_distance"),
        [
            (datetime(2025, 1, 6), Decimal("10.01"), 1, 2),
            (datetime(2025, 1, 27), Decimal("5.00"), 1, 1),
        ],
    )


def test_new_checkpoint_is_rejected_until_table_is_reset(lake, tmp_path):
    landing_dir = tmp_path / "rides"
    table = lake.table(tables.FLAGGED_TABLE)
    write_rides(landing_dir / "a.csv", (1, 6, 20, 1, 1))
    await_streams(taxi.start_flagged_rides(lake, str(landing_dir)))
    shutil.rmtree(lake.stream_checkpoint("flagged_rides"))
    write_rides(landing_dir / "b.csv", (2, 6, 20, 1, 1))
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        await_streams(taxi.start_flagged_rides(lake, str(landing_dir)))
    assert lake.log.read().filter("status = 'FAILED'").count() == 1

    table.reset()
    await_streams(taxi.start_flagged_rides(lake, str(landing_dir)))
    assert_rows(table.read().select("id"), [(1,), (2,)])


def test_running_stream_ingests_new_files_and_compacts_table(
    lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "BATCHES_PER_COMPACTION", 2)
    landing_dir = tmp_path / "rides"
    landing_dir.mkdir()
    query = taxi.start_flagged_rides(lake, str(landing_dir), every="100 milliseconds")
    try:
        for ride_id in (1, 2):
            write_rides(tmp_path / "draft", (ride_id, 6, 20, 1, 1))
            (tmp_path / "draft").rename(landing_dir / f"{ride_id}.csv")
            # Wait twice: a trigger already in progress may still report "no new data".
            query.processAllAvailable()
            query.processAllAvailable()
            assert lake.table(tables.FLAGGED_TABLE).row_count() == ride_id
    finally:
        query.stop()
    assert len(lake.read(tables.FLAGGED_TABLE).inputFiles()) == 1
