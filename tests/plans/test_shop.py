import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support.building import write_lines
from tests.support.comparing import assert_rows, values
from tests.support.landings import write_shop_day, make_order, shop_file_path
from tierline.operators.checks import QualityError
from tierline.plans.shop import (
    daily_load,
    quality,
    queries,
    sql,
    staging,
    star,
    warehouse,
)

# Synthetic customer records.
ANN_IN_FRANCE = "C1,Ann,Ash,ann@mail.example,2024-01-01,FR"
DUPLICATE_CUSTOMER = "C1,Bo,Birch,,,"


def read_visible_orders(lake):
    details_df = star.join_order_dimensions(warehouse.read_published_tables(lake))
    return details_df.select("file_date", "order_id", "country")


def test_catch_up_load_reports_each_outcome(lake, tmp_path):
    write_shop_day(tmp_path, 1, products=None)
    write_shop_day(tmp_path, 2, [make_order(f"O{i}") for i in range(10)])
    write_shop_day(tmp_path, 3, [make_order(), make_order(quantity=0, status="x" * 51)])
    write_shop_day(tmp_path, 4, customers=[ANN_IN_FRANCE, DUPLICATE_CUSTOMER])
    write_shop_day(tmp_path, 5, [make_order(product_id="a1")])
    write_shop_day(tmp_path, 6, [make_order(quantity=0)])
    write_shop_day(
        tmp_path,
        7,
        [make_order(), make_order(hour=11, quantity=0)],
        [ANN_IN_FRANCE] * 2,
    )
    write_shop_day(tmp_path, 8, [{"order_id": "O1"}])
    missing_columns_day = write_shop_day(tmp_path, 9, products=None)
    write_lines(
        shop_file_path(tmp_path, staging.PRODUCTS, missing_columns_day),
        "product_id",
        "A1",
    )

    days = staging.list_days_between(date(2025, 12, 1), date(2025, 12, 10))
    null_counts = (None, None, None)
    assert_rows(
        daily_load.load_days(lake, str(tmp_path), days),
        [
            (days[0], "missing_file", *null_counts, None),
            (days[1], "normal_completion", 1, 1, 10, days[1]),
            (days[2], "oversize_value", *null_counts, days[1]),
            (days[3], "primary_key", *null_counts, days[1]),
            (days[4], "foreign_key", *null_counts, days[1]),
            (days[5], "empty_table", 1, 1, 0, days[5]),
            (days[6], "warn_low_volume", 1, 1, 1, days[6]),
            (days[7], "malformed_file", *null_counts, days[6]),
            (days[8], "malformed_file", *null_counts, days[6]),
            (days[9], "missing_file", *null_counts, days[6]),
        ],
    )
    assert "2025-12-04: primary_key" in values(lake.log.read(), "error_message")
    assert_rows(read_visible_orders(lake), [(days[6], "O1", "FR")])

    write_shop_day(tmp_path, 4)
    rerun_df = daily_load.load_days(lake, str(tmp_path), [days[3]])
    assert_rows(rerun_df, [(days[3], "warn_low_volume", 1, 1, 1, days[6])])


def test_malformed_file_does_not_block_other_days(lake, tmp_path):
    truncated_day = write_shop_day(tmp_path, 1, orders=None)
    write_lines(
        shop_file_path(tmp_path, staging.ORDERS, truncated_day),
        '[{"deliberately": "cut off',
    )
    write_shop_day(tmp_path, 2, [make_order(), make_order("O2", quantity="two")])
    write_shop_day(tmp_path, 3, products=["A1,Mug,Home,free"])
    valid_day = write_shop_day(tmp_path, 4)

    runs_df = daily_load.load_days(lake, str(tmp_path))
    assert values(runs_df, "outcome") == [*["malformed_file"] * 3, "warn_low_volume"]
    assert_rows(read_visible_orders(lake), [(valid_day, "O1", "DE")])


def test_required_columns_are_validated_per_file(lake, tmp_path):
    without_quantity = {
        name: value for name, value in make_order("O2").items() if name != "quantity"
    }
    for day, extra_order in (
        (1, make_order("O2", quantity=None)),
        (2, without_quantity),
    ):
        orders_dir = shop_file_path(
            tmp_path, staging.ORDERS, write_shop_day(tmp_path, day, orders=None)
        )
        write_lines(f"{orders_dir}/main.json", json.dumps([make_order()]))
        write_lines(f"{orders_dir}/rest.json", json.dumps([extra_order] * 9))

    runs_df = daily_load.load_days(lake, str(tmp_path))
    assert values(runs_df, "outcome") == ["warn_low_volume", "malformed_file"]
    with pytest.raises(
        QualityError, match="orders_20251202.json/rest.json"
    ) as exc_info:
        staging.check_files(lake.spark, str(tmp_path))
    assert exc_info.value.report.count() == 8


def test_staging_job_count_is_independent_of_day_count(lake, tmp_path):
    sc, job_counts = lake.spark.sparkContext, []
    for num_days in (1, 6):
        days = [write_shop_day(tmp_path, day) for day in range(1, num_days + 1)]
        sc.setJobGroup(job_group := f"{tmp_path} {num_days}", "staging")
        for name in (staging.CUSTOMERS, staging.ORDERS):
            staging.stage_valid_files(
                lake.scratch(lake.spark), str(tmp_path), name, days
            )
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(job_group)))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < job_counts[0] == job_counts[1]


def test_partially_loaded_day_is_not_visible_to_readers(lake, tmp_path):
    assert_rows(read_visible_orders(lake), [])
    day = write_shop_day(tmp_path, 1)
    daily_load.load_days(lake, str(tmp_path))

    write_shop_day(tmp_path, 1, [make_order("O2")], [ANN_IN_FRANCE])
    reload = daily_load.DailyLoad(lake, str(tmp_path), [day])
    reload.stage()
    reload.build_dimensions()
    assert_rows(read_visible_orders(lake), [(day, "O1", "DE")])

    reload.build_facts()
    reload.check_and_publish()
    assert_rows(read_visible_orders(lake), [(day, "O2", "FR")])

    assert quality.check_stored_tables(lake).count() == 5
    with pytest.raises(QualityError, match="min_rows"):
        quality.check_stored_tables(lake, min_rows=2)


def test_backfill_overwrites_date_range_and_logs_missing_days(lake, tmp_path):
    first_day = write_shop_day(tmp_path, 1, [make_order(), make_order()])
    missing_day = date(2025, 12, 2)
    out_of_range_day = date(2025, 12, 3)
    write_lines(
        shop_file_path(tmp_path, staging.ORDERS, out_of_range_day),
        "deliberately not JSON",
    )
    placed_at = datetime(2025, 12, 1, 10, 0, 0, 1)
    record = (
        first_day,
        "O1",
        placed_at,
        "C1",
        "A1",
        1,
        Decimal("4.95"),
        "USD",
        "placed",
    )

    for _ in range(2):
        assert_rows(
            staging.backfill(lake, str(tmp_path), first_day, missing_day), [record] * 2
        )
    assert set(values(lake.log.read(), "error_message")) == {
        None,
        "2025-12-02: missing_file",
    }
