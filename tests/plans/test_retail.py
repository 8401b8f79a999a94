from datetime import date
from decimal import Decimal
from functools import partial
from unittest.mock import patch
from urllib.parse import unquote

import pytest

from tests.support.comparing import assert_rows
from tests.support.landings import write_sales_batch, sale
from tests.support.plans import count_files_read
from tierline.plans.retail import (
    bronze,
    gold,
    incremental,
    medallion,
    queries,
    replay,
    silver,
    sql,
)
from tierline.sources.marks import HighWaterMark
from tierline.sources.table import Table, UnknownVersionError


def read_quantities(lake, table_name):
    return lake.read(table_name).select("transaction_id", "quantity")


def load_incrementally(lake, landing_dir):
    bronze.ingest_sales(lake, str(landing_dir))
    incremental.load_new_sales(lake, lake.read(bronze.SALES_TABLE))


def test_full_load_is_idempotent_and_incremental_load_resumes_from_it(lake, tmp_path):
    first_ts = write_sales_batch(
        tmp_path, 2, sale("T1"), sale("T2", quantity=3, currency="EUR"), sale("")
    )
    second_ts = write_sales_batch(tmp_path, 3, sale("T1", quantity=0))
    summary = medallion.run_full_load(lake, str(tmp_path)).collect()

    assert ("gold.store_revenue", 1, Decimal("43.00")) in summary
    assert_rows(read_quantities(lake, silver.QUARANTINE_TABLE), [("T1", 0)])
    assert_rows(
        lake.read(bronze.SALES_TABLE)
        .groupBy(bronze.INGESTED_AT, "source_system")
        .count(),
        [(first_ts, "sales_csv", 3), (second_ts, "sales_batch_2", 1)],
    )
    logged_counts_df = lake.log.read().groupBy("table_name").sum("row_count")
    assert_rows(logged_counts_df, [row[:2] for row in summary])
    assert_rows(medallion.run_full_load(lake, str(tmp_path)), summary)

    write_sales_batch(tmp_path, 4, sale("T2", quantity=4))
    load_incrementally(lake, tmp_path)
    assert_rows(read_quantities(lake, silver.SALES_TABLE), [("T2", 4), (None, 1)])
    assert_rows(read_quantities(lake, silver.QUARANTINE_TABLE), [("T1", 0)])
    assert incremental.get_run_metrics(lake).count() == 1


def test_logs_missing_files_and_failed_gold_tables(lake, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        bronze.ingest(lake, str(tmp_path))
    silver.rebuild_sales(lake, lake.read(bronze.SALES_TABLE))
    with pytest.raises(UnknownVersionError):
        gold.publish_all(lake)

    failed_df = lake.log.read().filter("status = 'FAILED' AND error_message <> ''")
    table_names = [bronze.PRODUCTS_TABLE, bronze.STORES_TABLE]
    table_names += [gold.PRODUCT_PERFORMANCE.table_name, gold.STORE_REVENUE.table_name]
    assert_rows(
        failed_df.select("table_name", "row_count"), [(name, 0) for name in table_names]
    )
    assert lake.table(gold.DAILY_SALES.table_name).exists()


@pytest.mark.parametrize(
    "owner, step",
    [(incremental, "upsert_into_table"), (Table, "append"), (HighWaterMark, "advance")],
    ids=["before silver", "before quarantine", "before the mark"],
)
def test_interrupted_run_recovers_when_new_batch_arrives_before_retry(
    lake, tmp_path, owner, step
):
    first_ts = write_sales_batch(
        tmp_path, 2, sale("T1"), sale("T2"), sale(""), sale("T3", quantity=0)
    )
    bronze.ingest_sales(lake, str(tmp_path))
    with patch.object(owner, step, side_effect=OSError("stopped")), pytest.raises(
        OSError
    ):
        load_incrementally(lake, tmp_path)

    second_ts = write_sales_batch(
        tmp_path, 3, sale("T1", quantity=2), sale("T2", quantity=-1), sale("")
    )
    load_incrementally(lake, tmp_path)
    assert_rows(
        read_quantities(lake, silver.SALES_TABLE),
        [("T1", 2), ("T2", 1), (None, 1), (None, 1)],
    )
    assert_rows(read_quantities(lake, silver.QUARANTINE_TABLE), [("T3", 0), ("T2", -1)])
    assert_rows(
        incremental.get_run_metrics(lake),
        [(first_ts, 4, 3, 0, 1, 3), (second_ts, 3, 1, 1, 1, 4)],
    )


def test_incremental_load_without_new_rows_is_noop(lake, tmp_path):
    arrived_at = write_sales_batch(tmp_path, 2, sale())
    load_incrementally(lake, tmp_path)
    versions = {name: lake.table(name).version() for name in lake.table_names()}
    load_incrementally(lake, tmp_path)

    watermark = silver.get_sales_watermark(lake)
    assert watermark.value() == arrived_at
    assert (
        count_files_read(
            watermark.rows_after(lake.read(bronze.SALES_TABLE), bronze.INGESTED_AT)
        )
        == 0
    )
    assert {name: lake.table(name).version() for name in lake.table_names()} == versions


def test_corrections_propagate_to_all_gold_tables(lake, tmp_path):
    write_sales_batch(
        tmp_path, 2, sale("T1", day=5), sale("T2", day=6), sale("T3", day=6, price="")
    )
    medallion.run_incremental_load(lake, str(tmp_path))
    moved = sale("T1", day=7, store="S2")
    repriced = sale("T2", day=7, price="0.42", currency="INR")
    write_sales_batch(tmp_path, 3, moved, repriced)
    medallion.run_incremental_load(lake, str(tmp_path))

    expected = [(date(2025, 1, 6), 1, None), (date(2025, 1, 7), 2, Decimal("10.01"))]
    assert_rows(lake.read(gold.DAILY_SALES.table_name), expected)
    incremental_dfs = {report: lake.read(report.table_name) for report in gold.REPORTS}
    gold.publish_all(lake)
    for report, df in incremental_dfs.items():
        assert_rows(df, lake.read(report.table_name).collect())


def test_out_of_order_batch_is_loaded_exactly_once(lake, tmp_path):
    for months in ((2, 4), (3, 5), ()):
        for month in months:
            write_sales_batch(tmp_path, month, sale(f"T{month}"))
        load_incrementally(lake, tmp_path)
    sorted_df = lake.read(bronze.SALES_TABLE).orderBy(bronze.INGESTED_AT)
    assert [row.transaction_id for row in sorted_df.collect()] == [
        "T2",
        "T4",
        "T3",
        "T5",
    ]
    assert_rows(
        read_quantities(lake, silver.SALES_TABLE),
        [(f"T{month}", 1) for month in range(2, 6)],
    )


def test_single_row_upsert_rewrites_small_fraction_of_batch(lake, tmp_path):
    write_sales_batch(tmp_path, 2, *(sale(f"T{i}") for i in range(2000)))
    load_incrementally(lake, tmp_path)
    table = silver.get_sales_table(lake)
    old_version = table.version().version
    old_files = set(table.read().inputFiles())
    write_sales_batch(tmp_path, 3, sale("T7", quantity=2))
    load_incrementally(lake, tmp_path)

    new_files = set(table.read().inputFiles()) - old_files
    assert lake.spark.read.parquet(*map(unquote, new_files)).count() < 2000 / 10
    assert [df.count() for df in table.difference(old_version, old_version + 1)] == [
        1,
        1,
    ]


def test_replay_with_late_exchange_rate_releases_sales_once_despite_interruption(
    lake, tmp_path
):
    gbp_sale = partial(sale, currency="GBP")
    rates = {"GBP": Decimal("1.25")}
    write_sales_batch(
        tmp_path, 2, sale("T1"), gbp_sale("T2"), gbp_sale("T3"), gbp_sale("")
    )
    updates = (
        gbp_sale("T1", quantity=2),
        sale("T2", quantity=3),
        gbp_sale("T3", quantity=4),
    )
    expected_watermark = write_sales_batch(
        tmp_path, 3, *updates, gbp_sale("T4", quantity=0), sale("")
    )
    load_incrementally(lake, tmp_path)
    with patch.object(Table, "replace", side_effect=OSError("stopped")), pytest.raises(
        OSError
    ):
        replay.replay_quarantine(lake, rates)

    outcomes_df = replay.replay_quarantine(lake, rates).groupBy("outcome").count()
    assert_rows(outcomes_df, [("released", 3), ("superseded", 2), ("still_invalid", 1)])
    assert replay.replay_quarantine(lake, rates).count() == 1
    expected = [("T1", 2), ("T2", 3), ("T3", 4), (None, 1), (None, 1)]
    assert_rows(read_quantities(lake, silver.SALES_TABLE), expected)
    assert_rows(read_quantities(lake, silver.QUARANTINE_TABLE), [("T4", 0)])
    assert silver.get_sales_watermark(lake).value() == expected_watermark
