"""Run a job from a shell or a scheduler. A failed job or quality gate exits with status 1."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.operators import layout
from tierline.operators.checks import QualityError, enforce_checks
from tierline.operators.profiling import summarise_columns
from tierline.plans.education import weekly
from tierline.plans.monitoring import reports
from tierline.plans.orders import lifecycle
from tierline.plans.pos import summary
from tierline.plans.retail import bronze, gold, medallion, replay
from tierline.plans.shop import daily_load, quality, staging
from tierline.plans.taxi import tables, validation
from tierline.session import build_session
from tierline.sources.catalog import build_inventory
from tierline.sources.delimited import read_csv
from tierline.sources.lake import Lake
from tierline.sources.uploads import read_lines
from tierline.streaming.batches import await_streams
from tierline.streaming.retail import start_sales_upsert
from tierline.streaming.shop import start_current_orders, start_staging
from tierline.streaming.taxi import start_flagged_rides, start_weekly_stats

MAX_DISPLAY_ROWS = 50

logger = logging.getLogger("tierline")


def retail_load(lake: Lake, landing: str, single_line: bool = False) -> DataFrame:
    """Ingest new sales batches, then run a full refresh of silver and gold."""
    return medallion.run_full_load(lake, landing, single_line)


def retail_incremental(
    lake: Lake, landing: str, single_line: bool = False
) -> DataFrame:
    """Ingest new sales batches, upsert them incrementally, and update the gold tables."""
    return medallion.run_incremental_load(lake, landing, single_line).orderBy(
        F.desc("mark")
    )


def retail_replay(lake: Lake, rates: Mapping[str, Decimal]) -> DataFrame:
    """Reprocess quarantined sales with additional exchange rates, and update the gold tables."""
    outcomes_df = replay.replay_quarantine(lake, rates)
    gold.publish_all(lake, incrementally=True)
    return outcomes_df.groupBy("outcome").count()


def ingest_csv(lake: Lake, csv: str, name: str, single_line: bool = False) -> DataFrame:
    """Load CSV files into a bronze table with an inferred schema, and summarise its columns."""
    return summarise_columns(
        bronze.ingest_with_inferred_schema(lake, name, csv, single_line)
    )


def retail_stream(
    lake: Lake, landing: str, every: str | None = None, single_line: bool = False
) -> DataFrame:
    """Run a streaming upsert of sales batches, keeping store revenue up to date."""
    stores_df = read_csv(
        lake.spark, f"{landing}/{bronze.STORES_FILE}", bronze.STORES_SCHEMA
    )
    await_streams(start_sales_upsert(lake, landing, stores_df, every, single_line))
    return lake.read(gold.STORE_REVENUE.table_name).orderBy(F.desc(gold.REVENUE_COLUMN))


def shop_load(
    lake: Lake,
    landing: str,
    start: date | None = None,
    end: date | None = None,
    low_volume: int = daily_load.LOW_VOLUME_THRESHOLD,
    single_line: bool = False,
) -> DataFrame:
    """Load one day, a date range or all available days into the star schema."""
    days = (
        staging.list_days_between(start or end, end or start) if start or end else None
    )
    runs_df = daily_load.load_days(lake, landing, days, low_volume, single_line)
    return enforce_checks(
        runs_df.withColumn(
            "passed", F.col("outcome").isin(*daily_load.SUCCESS_OUTCOMES)
        )
    )


def shop_check_files(lake: Lake, landing: str, single_line: bool = False) -> DataFrame:
    """Check that every landing file has the expected columns."""
    return staging.check_files(lake.spark, landing, single_line).orderBy(
        staging.FILE_DATE, "path"
    )


def shop_backfill(lake: Lake, landing: str, start: date, end: date) -> DataFrame:
    """Backfill staged orders from the source files for a date range."""
    staged_df = staging.backfill(lake, landing, start, end)
    return staged_df.groupBy(staging.FILE_DATE).count().orderBy(staging.FILE_DATE)


def shop_gates(lake: Lake, min_rows: int = 1) -> DataFrame:
    """Run row count and null key checks on the stored warehouse tables."""
    return quality.check_stored_tables(lake, min_rows)


def shop_stream(lake: Lake, landing: str, every: str | None = None) -> DataFrame:
    """Stream daily files into staging and maintain the latest version of each order."""
    await_streams(
        *start_staging(lake, landing, every), start_current_orders(lake, landing, every)
    )
    return staging.summarize_readiness(staging.read_all(lake)).orderBy(
        staging.FILE_DATE
    )


def education_weekly(
    lake: Lake, landing: str, week: str, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Ingest an upload of enrollment files, clean all records and rebuild the gold tables."""
    weekly.run_weekly(lake, read_lines(lake.spark, landing), week, aliases=aliases)
    return weekly.get_yearly_metrics(lake).orderBy("academic_year")


def taxi_rides(lake: Lake, csv: str) -> DataFrame:
    """Rebuild the ride tables and list the rides to investigate."""
    return tables.run_ride_job(lake, csv).orderBy("position")


def taxi_validate(lake: Lake) -> DataFrame:
    """Report row counts, missing values and anomalies in the stored ride tables."""
    return validation.build_validation_report(lake)


def taxi_stream(lake: Lake, landing: str, every: str | None = None) -> DataFrame:
    """Flag rides and update the weekly statistics as ride files arrive."""
    await_streams(
        start_flagged_rides(lake, landing, every),
        start_weekly_stats(lake, landing, every),
    )
    return lake.read(tables.WEEKLY_TABLE).orderBy("week")


def orders_lifecycle(lake: Lake, csv: str, single_line: bool = False) -> DataFrame:
    """Load an order export, then apply the update, append and delete operations."""
    return (
        lifecycle.run_from_csv(lake, csv, single_line)
        .history()
        .orderBy(F.desc("version"))
    )


def till_summary(
    lake: Lake, csv: str, export: str, single_line: bool = False
) -> DataFrame:
    """Export a JSON summary of point-of-sale transactions."""
    summary_df = summary.run_summary_job(
        lake.spark, csv, f"{lake.root}/exports/{export}", single_line
    )
    return summary_df.groupBy("section").count()


def show(lake: Lake, table: str, version: int | None = None) -> DataFrame:
    """Show the first rows of a table at its current or an earlier version."""
    return lake.table(table).read(version)


def sql(lake: Lake, query: str) -> DataFrame:
    """Run a Spark SQL query on the lake. Reference tables as <layer>.<table> or <layer>_<table>."""
    lake.register()
    lake.create_views()
    return lake.spark.sql(query)


def catalog(lake: Lake, like: str = "*") -> DataFrame:
    """Register the lake's tables in the catalog, and list its databases and tables with sizes."""
    lake.register()
    return build_inventory(lake.spark, like).orderBy("database_name", "table_name")


def reset(lake: Lake, table: str) -> DataFrame:
    """Truncate a table in a new version so that a stream with a new checkpoint can rebuild it."""
    lake.table(table).reset()
    return history(lake, table)


def history(lake: Lake, table: str) -> DataFrame:
    """Show a table's version history, newest first."""
    return lake.table(table).history().orderBy(F.desc("version"))


def optimize(
    lake: Lake, table: str, cluster_by: Sequence[str] | None = None
) -> DataFrame:
    """Compact a table's small files, or cluster its rows for lookups."""
    if cluster_by:
        layout.cluster(lake.table(table), cluster_by)
    else:
        layout.compact(lake.table(table))
    return layout.describe(lake.table(table))


def run_log(lake: Lake, table: str | None = None) -> DataFrame:
    """List the logged runs, newest first."""
    return reports.list_runs(lake.log.read(), table)


COMMANDS: Sequence[Callable[..., DataFrame]] = (
    retail_load,
    retail_incremental,
    retail_replay,
    retail_stream,
    ingest_csv,
    shop_load,
    shop_check_files,
    shop_backfill,
    shop_gates,
    shop_stream,
    education_weekly,
    taxi_rides,
    taxi_validate,
    taxi_stream,
    orders_lifecycle,
    till_summary,
    show,
    sql,
    catalog,
    reset,
    history,
    optimize,
    run_log,
)

# Keyword arguments for argparse's add_argument, keyed by command parameter name.
OPTIONS = {
    "lake": {"help": "root folder of the stored tables"},
    "landing": {"help": "folder in which the input files land"},
    "csv": {"help": "a CSV file, or a folder of them with one header"},
    "single_line": {
        "help": "each record is one line (JSON lines, no quoted breaks), so files can be split",
        "action": "store_true",
    },
    "name": {"help": "name of the table in the bronze layer"},
    "rates": {
        "help": 'US dollars per unit, such as {"GBP": 1.25}',
        "type": partial(json.loads, parse_float=Decimal),
    },
    "aliases": {
        "help": 'districts to rename, such as {"Old": "New"}',
        "type": json.loads,
    },
    "like": {"help": "pattern of database names, such as 'silver|gold*'"},
    "start": {"help": "first day, as YYYY-MM-DD", "type": date.fromisoformat},
    "end": {"help": "last day, as YYYY-MM-DD", "type": date.fromisoformat},
    "low_volume": {"help": "warn about a day with fewer orders", "type": int},
    "min_rows": {"help": "rows that each table needs per day", "type": int},
    "every": {"help": "keep running at this interval, such as '1 minute'"},
    "week": {"help": "label under which the upload is ingested once, such as 2025-W07"},
    "export": {"help": "name of the new folder under <lake>/exports"},
    "table": {"help": "table name, as <layer>.<table>"},
    "version": {"help": "version number", "type": int},
    "query": {"help": "the SQL text"},
    "cluster_by": {"help": "columns that lookups filter on", "nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command and one option per parameter."""
    parser = argparse.ArgumentParser(prog="tierline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            name,
            help=help_text,
            description=help_text,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(command=command)
        for option, parameter in inspect.signature(command).parameters.items():
            flag = f"--{option.replace('_', '-')}"
            required = parameter.default is parameter.empty
            subparser.add_argument(flag, required=required, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show its result and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    command = options.pop("command")
    lake = Lake(build_session(), options.pop("lake"))
    try:
        command(lake, **options).show(MAX_DISPLAY_ROWS, truncate=60)
    except QualityError as error:
        error.report.orderBy("passed").show(MAX_DISPLAY_ROWS, truncate=60)
        logger.error("%s", error)
        return 1
    return 0
