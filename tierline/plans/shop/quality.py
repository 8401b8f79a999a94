"""Warehouse constraints and data quality checks, evaluated per day.

Parquet does not enforce length or key constraints, so they are checked by querying for violations.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tierline.operators import checks
from tierline.operators.reshape import union_with_label
from tierline.plans.shop import staging, warehouse
from tierline.plans.shop.staging import FILE_DATE
from tierline.plans.shop.star import StarSchema
from tierline.sources.lake import Lake
from tierline.sources.scratch import materialize

DIMENSION_KEYS = {"dim_customers": "customer_id", "dim_products": "product_id"}
PRIMARY_KEYS = {**DIMENSION_KEYS, "fact_orders": "order_id"}


def oversize_values(staged_tables: Mapping[str, DataFrame]) -> DataFrame:
    """List staged columns with values that exceed their declared maximum length."""
    violations = {
        name: checks.find_oversize_values(df, staging.MAX_COLUMN_LENGTHS, [FILE_DATE])
        for name, df in staged_tables.items()
    }
    return union_with_label(violations, "table_name").select(
        FILE_DATE, "table_name", "column_name", "row_count", "max_length"
    )


def find_primary_key_violations(star_schema: StarSchema) -> DataFrame:
    """List null and duplicate primary keys."""
    tables = star_schema._asdict()
    violations = {
        name: checks.find_key_violations(tables[name], key, [FILE_DATE])
        for name, key in PRIMARY_KEYS.items()
    }
    return union_with_label(violations, "table_name").select(
        FILE_DATE, "table_name", "key_value", "row_count"
    )


def find_foreign_key_orphans(star_schema: StarSchema) -> DataFrame:
    """List customer and product keys in the fact table that are missing from that day's dimensions."""
    tables = star_schema._asdict()
    orphans = {
        key: checks.find_orphan_keys(
            star_schema.fact_orders, tables[name], key, [FILE_DATE]
        )
        for name, key in DIMENSION_KEYS.items()
    }
    return union_with_label(orphans, "column_name").select(
        FILE_DATE, "column_name", "key_value", "fact_rows"
    )


def build_quality_checks(min_rows: int = 1) -> list[checks.Check]:
    """Build the row count and null key checks."""
    return [
        *(checks.min_rows(name, min_rows) for name in StarSchema._fields),
        checks.no_null_keys("fact_orders", *DIMENSION_KEYS.values()),
        checks.no_null_keys(staging.ORDERS, *DIMENSION_KEYS.values()),
    ]


def check_stored_tables(lake: Lake, min_rows: int = 1) -> DataFrame:
    """Run read-only quality checks on every stored day, independently of any load.

    Returns the report if all checks pass; otherwise raises ``QualityError`` with the report attached.
    """
    tables = warehouse.read_built_tables(lake)._asdict()
    tables[staging.ORDERS] = staging.table(lake, staging.ORDERS).read()
    return checks.enforce_checks(
        materialize(
            checks.run_checks(tables, build_quality_checks(min_rows), by=[FILE_DATE])
        )
    )
