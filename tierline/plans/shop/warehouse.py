"""Storage and publication of the star schema.

A day's data is not visible until it is published. Readers use the latest release, a single record
that pins a file date and a version of each table, so all three tables are updated atomically.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.operators.changes import overwrite_partitions
from tierline.plans.shop import staging
from tierline.plans.shop.staging import FILE_DATE
from tierline.plans.shop.star import StarSchema, build_star_schema
from tierline.sources.columns import create_empty_df
from tierline.sources.lake import Lake
from tierline.sources.parquet import rebalance_partitions
from tierline.sources.table import Table

_RELEASES_JOURNAL = "warehouse_releases"


def table(lake: Lake, table_name: str) -> Table:
    """Return a warehouse table, partitioned by file date."""
    return lake.table(f"warehouse.{table_name}", partition_by=[FILE_DATE])


def overwrite_days(
    lake: Lake, table_name: str, df: DataFrame, days: Sequence[date] | None = None
) -> DataFrame:
    """Overwrite the given daily partitions (all by default) and return their stored rows."""
    target = table(lake, table_name)
    partition_filter = F.lit(True) if days is None else F.col(FILE_DATE).isin(*days)
    rebalanced = rebalance_partitions(
        df, [FILE_DATE], None if days is None else len(days)
    )
    lake.log.record(
        f"warehouse.{table_name}",
        lambda: overwrite_partitions(target, partition_filter, rebalanced),
    )
    return target.read().filter(partition_filter)


def read_built_tables(lake: Lake) -> StarSchema:
    """Read all partitions of the warehouse tables, including unpublished ones."""
    return StarSchema(*(table(lake, name).read() for name in StarSchema._fields))


def publish(lake: Lake, day: date) -> None:
    """Publish a built day unless a later one is published, so backfills never roll readers back."""
    published_day = get_published_day(lake)
    if published_day is None or day >= published_day:
        versions = {
            name: table(lake, name).version().version for name in StarSchema._fields
        }
        lake.journal(_RELEASES_JOURNAL).add(
            {FILE_DATE: day.isoformat(), "versions": versions}
        )


def get_published_day(lake: Lake) -> date | None:
    """Return the currently published day, if any."""
    release = lake.journal(_RELEASES_JOURNAL).last()
    return date.fromisoformat(release[FILE_DATE]) if release else None


def read_published_tables(lake: Lake) -> StarSchema:
    """Read the published day's snapshot, or empty tables if nothing has been published yet."""
    release = lake.journal(_RELEASES_JOURNAL).last()
    if release is None:
        return build_star_schema(
            {
                name: create_empty_df(lake.spark, schema)
                for name, schema in staging.SCHEMAS.items()
            }
        )
    partition_filter = F.col(FILE_DATE) == date.fromisoformat(release[FILE_DATE])
    versions = release["versions"]
    return StarSchema(
        *(
            table(lake, name).read(versions[name]).filter(partition_filter)
            for name in StarSchema._fields
        )
    )
