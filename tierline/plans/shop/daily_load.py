"""Daily load: stage landing files, then build, validate and publish the star schema.

Days are independent, so a backfill stages, builds and validates all its days in the
same few Spark jobs. Only the decision to publish is made per day.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.values import any_null, any_of, first_match
from tierline.operators.checks import count_rows, all_rows, is_oversize
from tierline.plans.shop import quality, staging, star, warehouse
from tierline.plans.shop.staging import FILE_DATE
from tierline.sources.lake import Lake
from tierline.sources.records import from_records
from tierline.steps import map_concurrently, run_concurrently

LOG_NAME = "warehouse"
LOW_VOLUME_THRESHOLD = 10

RUN_REPORT_SCHEMA = {
    FILE_DATE: "date",
    "outcome": "string",
    "customer_rows": "bigint",
    "product_rows": "bigint",
    "fact_rows": "bigint",
    "published_date": "date",
}

# Outcomes that leave the warehouse unchanged, and those that count as success. The remaining
# one, empty_table, is a valid day with no orders: it is published, then logged as a failure.
REJECTED_OUTCOMES = (
    "malformed_file",
    "missing_file",
    "oversize_value",
    "primary_key",
    "foreign_key",
)
SUCCESS_OUTCOMES = ("warn_low_volume", "normal_completion")

_DIMENSION_SOURCES = {
    "dim_customers": staging.CUSTOMERS,
    "dim_products": staging.PRODUCTS,
}


@dataclass(frozen=True)
class LoadResult:
    """A day's load outcome and, unless it is rejected, the row counts of its three tables."""

    outcome: str
    customer_rows: int | None = None
    product_rows: int | None = None
    fact_rows: int | None = None

    @property
    def publishable(self) -> bool:
        """Whether the day's data can be published to the warehouse."""
        return self.outcome not in REJECTED_OUTCOMES


def assess(
    staged_tables: Mapping[str, DataFrame],
    star_schema: star.StarSchema,
    low_volume: int = LOW_VOLUME_THRESHOLD,
) -> dict[date, LoadResult]:
    """Run all constraint and quality checks in one query; return a result for each day with rows."""
    has_null_key = any_null(*quality.DIMENSION_KEYS.values())
    counts = count_rows(
        *(
            (
                df,
                {
                    name: all_rows(),
                    f"oversize_{name}": is_oversize(df, staging.MAX_COLUMN_LENGTHS),
                },
            )
            for name, df in staged_tables.items()
        ),
        (star_schema.dim_customers, {"customer_rows": all_rows()}),
        (star_schema.dim_products, {"product_rows": all_rows()}),
        (star_schema.fact_orders, {"fact_rows": all_rows(), "null_keys": has_null_key}),
        (quality.find_primary_key_violations(star_schema), {"bad_keys": all_rows()}),
        (quality.find_foreign_key_orphans(star_schema), {"orphans": all_rows()}),
        by=[FILE_DATE],
    )
    rules = [
        (any_of(F.col(name) == 0 for name in staged_tables), "missing_file"),
        (
            any_of(F.col(f"oversize_{name}") > 0 for name in staged_tables),
            "oversize_value",
        ),
        (F.col("bad_keys") > 0, "primary_key"),
        (F.col("orphans") + F.col("null_keys") > 0, "foreign_key"),
        (F.col("fact_rows") == 0, "empty_table"),
        (F.col("fact_rows") < low_volume, "warn_low_volume"),
    ]
    outcome = first_match(rules, default="normal_completion")
    row_counts = (
        F.when(~outcome.isin(*REJECTED_OUTCOMES), F.col(name))
        for name in ("customer_rows", "product_rows", "fact_rows")
    )
    return {
        day: LoadResult(*values)
        for day, *values in counts.select(FILE_DATE, outcome, *row_counts).collect()
    }


@dataclass(frozen=True)
class DailyLoad:
    """Daily load steps for a scheduler to call individually. Each step is safe to retry."""

    lake: Lake
    landing: str
    days: Sequence[date]
    low_volume: int = LOW_VOLUME_THRESHOLD
    single_line: bool = False

    def stage(self) -> set[date]:
        """Overwrite the selected days in the staging tables; return days with a malformed file."""

        def stage_table(name: str) -> list[date]:
            return staging.stage_valid_files(
                self.lake, self.landing, name, self.days, self.single_line
            )

        return set().union(
            *map_concurrently(self.lake.spark, stage_table, staging.FEEDS)
        )

    def build_dimensions(self) -> None:
        """Build the customer and product dimensions from staging for the selected days."""

        def build_table(name: str) -> None:
            dimension = star.build_dimension(self._staged(_DIMENSION_SOURCES[name]))
            warehouse.overwrite_days(self.lake, name, dimension, self.days)

        map_concurrently(self.lake.spark, build_table, _DIMENSION_SOURCES)

    def build_facts(self) -> None:
        """Build the orders fact table from staging for the selected days."""
        facts = star.build_fact_orders(self._staged(staging.ORDERS))
        warehouse.overwrite_days(self.lake, "fact_orders", facts, self.days)

    def check_and_publish(self, malformed_days: Collection[date] = ()) -> DataFrame:
        """Publish valid days, oldest first, log every day's run and return a ``RUN_REPORT_SCHEMA`` report."""
        staged_tables = {name: self._staged(name) for name in staging.FEEDS}
        star_schema = star.StarSchema(
            *map(self._of_days, warehouse.read_built_tables(self.lake))
        )
        results = assess(staged_tables, star_schema, self.low_volume)
        results.update(dict.fromkeys(malformed_days, LoadResult("malformed_file")))
        runs = []
        for day in sorted(self.days):
            result = results.get(day, LoadResult("missing_file"))
            if result.publishable:
                warehouse.publish(self.lake, day)
            if result.outcome in SUCCESS_OUTCOMES:
                self.lake.log.succeeded(LOG_NAME, result.fact_rows)
            else:
                self.lake.log.failed(LOG_NAME, f"{day}: {result.outcome}")
            published_day = warehouse.get_published_day(self.lake)
            runs.append(
                {FILE_DATE: day, **asdict(result), "published_date": published_day}
            )
        return from_records(self.lake.spark, runs, RUN_REPORT_SCHEMA)

    def _staged(self, name: str) -> DataFrame:
        return self._of_days(staging.table(self.lake, name).read())

    def _of_days(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col(FILE_DATE).isin(*self.days))


def load_days(
    lake: Lake,
    landing_dir: str,
    days: Sequence[date] | None = None,
    low_volume: int = LOW_VOLUME_THRESHOLD,
    single_line: bool = False,
) -> DataFrame:
    """Load the given days (by default, all days with a landing file) and return the run report."""
    if days is None:
        days = [
            d
            for name in staging.FEEDS
            for d in staging.list_landed_days(lake.spark, landing_dir, name)
        ]
    load = DailyLoad(lake, landing_dir, sorted(set(days)), low_volume, single_line)
    malformed_days = load.stage()
    run_concurrently(lake.spark, load.build_dimensions, load.build_facts)
    return load.check_and_publish(malformed_days)
