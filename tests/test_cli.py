"""End-to-end CLI tests, from synthetic input files to printed output."""

import pytest

from tests.support.building import write_lines
from tests.support.landings import write_rides, write_sales_batch, write_shop_day, sale
from tierline import cli
from tierline.plans.education import gold, weekly
from tierline.plans.orders.lifecycle import ORDER_SCHEMA
from tierline.plans.pos.transactions import TRANSACTION_SCHEMA


@pytest.fixture
def run(lake, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: lake.spark)
    # Fail fast instead of waiting minutes for retries.
    monkeypatch.setattr(weekly, "RETRIES", 0)

    def run_command(*args, status=0):
        assert cli.main([*map(str, args), "--lake", lake.root]) == status
        return capsys.readouterr().out

    return run_command


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    output = capsys.readouterr().out
    assert all(command.__name__.replace("_", "-") in output for command in cli.COMMANDS)


@pytest.mark.parametrize(
    "command", ["retail-load", "retail-incremental", "retail-stream"]
)
def test_retail_commands_load_silver_sales(spark, run, tmp_path, command):
    write_sales_batch(tmp_path, 2, sale(price="12.34"))
    run(command, "--landing", tmp_path)
    assert spark.table("silver.sales").count() == 1
    assert "12.34000" in run(
        "sql", "--query", "SELECT sum(total_amount_usd) FROM silver_sales"
    )


def test_csv_with_inferred_schema_appears_in_catalog(run, tmp_path):
    path = write_lines(tmp_path / "a.csv", "n,price", "1,4.50")
    assert "fractional" in run(
        "ingest-csv", "--csv", path, "--name", "prices", "--single-line"
    )
    assert "4.50" in run("sql", "--query", "SELECT price FROM bronze.prices")
    assert "DELETE" in run("reset", "--table", "bronze.prices")
    assert "prices" in run("catalog", "--like", "bronze")


def test_shop_commands_report_failed_days(run, tmp_path):
    valid_day = write_shop_day(tmp_path, 1)
    incomplete_day = write_shop_day(tmp_path, 2, products=None)
    assert "warn_low_volume" in run(
        "shop-load", "--landing", tmp_path, "--start", valid_day
    )
    run("shop-gates")
    assert "false" in run("shop-check-files", "--landing", tmp_path)
    assert "missing_file" in run("shop-load", "--landing", tmp_path, status=1)
    assert "dim_products" in run("shop-gates", status=1)
    assert str(incomplete_day) in run(
        "shop-backfill",
        "--landing",
        tmp_path,
        "--start",
        valid_day,
        "--end",
        incomplete_day,
    )


def test_shop_stream(run, tmp_path):
    assert str(write_shop_day(tmp_path, 1)) in run("shop-stream", "--landing", tmp_path)


def test_education_weekly_builds_gold_tables(run, lake, tmp_path):
    header = "school_id,academic_year,district,grade,gender,enrolled_students"
    write_lines(
        tmp_path / "upload" / "a.csv",
        header,
        "S,2024,north,1,f,30",
        "S,2024,north,1,m,",
    )
    assert "60.0" in run(
        "education-weekly", "--landing", tmp_path / "upload", "--week", "2025-W01"
    )
    assert set(map(gold.table_name, gold.REPORTS)) < set(lake.table_names())


def test_taxi_load_validation_and_run_log(run, tmp_path):
    path = write_rides(tmp_path / "rides" / "a.csv", (4711, 6, 20, 1, 1))
    assert "4711" in run("taxi-rides", "--csv", path)
    assert "bronze_count" in run("taxi-validate")
    assert run("run-log", "--table", "gold.top_rides").count("SUCCESS") == 1


def test_taxi_stream(run, tmp_path):
    write_rides(tmp_path / "rides" / "a.csv", (1, 7, 20, 1, 1))
    assert "2025-01-06" in run("taxi-stream", "--landing", tmp_path / "rides")


def test_orders_and_table_maintenance(run, tmp_path):
    order = "1,U1,2024-01-15 10:00:00,IN,500,CREATED"
    path = write_lines(tmp_path / "a.csv", ",".join(ORDER_SCHEMA), order)
    assert "DELETE" in run("orders-lifecycle", "--csv", path)
    assert "FLAT50" in run("show", "--table", "sales.orders")
    assert "FLAT50" not in run("show", "--table", "sales.orders", "--version", 0)
    run("optimize", "--table", "sales.orders")
    run("optimize", "--table", "sales.orders", "--cluster-by", "customer_id")
    history = run("history", "--table", "sales.orders")
    assert "COMPACT" in history and "CLUSTER" in history


def test_till_summary(run, tmp_path):
    path = write_lines(
        tmp_path / "a.csv",
        ",".join(TRANSACTION_SCHEMA),
        "1,7,,2025-10-01,5,Pen,2,1,2,,",
    )
    assert "daily_total_sales" in run(
        "till-summary", "--csv", path, "--export", "october"
    )
