"""Star schema transformations. Every table has ``file_date``, so one pass builds any number of days."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.values import any_null, holds
from tierline.operators.dedup import get_latest_per_key
from tierline.operators.joins import join_lookup
from tierline.plans.shop import staging
from tierline.plans.shop.staging import FILE_DATE
from tierline.sources.scratch import Lookup

BASE_CURRENCY = "USD"

FACT_COLUMNS = (
    "order_id",
    "order_timestamp_utc",
    "customer_id",
    "product_id",
    "quantity",
    "total_amount",
    "currency_mismatch_flag",
    "status",
)


class StarSchema(NamedTuple):
    """The warehouse's dimension and fact tables. Field names match the table names."""

    dim_customers: DataFrame
    dim_products: DataFrame
    fact_orders: DataFrame


def build_star_schema(staged: Mapping[str, DataFrame]) -> StarSchema:
    """Derive the warehouse tables from the staging tables."""
    return StarSchema(
        build_dimension(staged[staging.CUSTOMERS]),
        build_dimension(staged[staging.PRODUCTS]),
        build_fact_orders(staged[staging.ORDERS]),
    )


def build_dimension(staged: DataFrame) -> DataFrame:
    """Drop exact duplicates. Conflicting rows are kept for the primary key check to report."""
    return staged.select(
        FILE_DATE, *(name for name in staged.columns if name != FILE_DATE)
    ).distinct()


def build_fact_orders(orders: DataFrame) -> DataFrame:
    """Return the latest valid version of each order per file date."""
    return select_fact_columns(get_latest_valid_orders(orders, [FILE_DATE, "order_id"]))


def order_precedence() -> list[Column]:
    """Return the sort keys for selecting an order's latest version. Null timestamps rank as latest."""
    return [F.col("order_timestamp").isNull(), F.col("order_timestamp")]


def get_latest_valid_orders(orders: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Validate, then deduplicate, so that a newer invalid version cannot replace a valid one."""
    valid_orders = orders.filter(
        (F.col("quantity") > 0) & ~any_null("customer_id", "product_id")
    )
    return get_latest_per_key(valid_orders, keys, order_precedence())


def select_fact_columns(orders: DataFrame) -> DataFrame:
    """Project orders onto the fact schema. Non-USD amounts are flagged, not converted."""
    derived_columns = {
        "order_timestamp_utc": F.col("order_timestamp"),
        "currency_mismatch_flag": holds(F.col("currency") != BASE_CURRENCY).cast("int"),
    }
    return orders.withColumns(derived_columns).select(FILE_DATE, *FACT_COLUMNS)


def join_order_dimensions(star_schema: StarSchema) -> DataFrame:
    """Join facts to the customer and product dimensions. Expects stored tables with valid keys.

    A dimension is broadcast if its measured size is small enough. Otherwise skewed join keys,
    such as a guest account, are split.
    """
    customers = Lookup.of(
        star_schema.dim_customers.select(FILE_DATE, "customer_id", "email", "country")
    )
    products = Lookup.of(
        star_schema.dim_products.select(
            FILE_DATE, "product_id", "product_name", "category"
        )
    )
    order_details = star_schema.fact_orders.select(FILE_DATE, *FACT_COLUMNS)
    order_details = join_lookup(
        order_details, customers, [FILE_DATE, "customer_id"], "inner"
    )
    order_details = join_lookup(
        order_details, products, [FILE_DATE, "product_id"], "inner"
    )
    return order_details.select(
        FILE_DATE, *FACT_COLUMNS, "email", "country", "product_name", "category"
    )


def aggregate_revenue_by_country_and_category(star_schema: StarSchema) -> DataFrame:
    """Aggregate daily orders, units and USD amount by customer country and product category.

    Only facts that match exactly one customer and one product are included. Facts are
    pre-aggregated before each join to limit skew: a hot customer key reduces to one row per
    product, and a hot product key to one row per country.
    """
    currency_mismatch = F.col("currency_mismatch_flag")
    measures = {
        "order_count": F.lit(1),
        "units": F.col("quantity"),
        "mismatch_orders": currency_mismatch,
        "usd_amount": F.when(currency_mismatch == 0, F.col("total_amount")),
    }

    def sum_measures(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(FILE_DATE, *keys).agg(
            *(F.sum(name).alias(name) for name in measures)
        )

    def join_dimension(
        df: DataFrame, dim: DataFrame, join_key: str, attribute: str
    ) -> DataFrame:
        dim_by_key = dim.groupBy(FILE_DATE, join_key).agg(
            F.count("*").alias("candidates"), F.max(attribute).alias(attribute)
        )
        return df.join(
            dim_by_key.filter(F.col("candidates") == 1), [FILE_DATE, join_key]
        )

    totals = sum_measures(
        star_schema.fact_orders.withColumns(measures), "customer_id", "product_id"
    )
    totals = join_dimension(totals, star_schema.dim_customers, "customer_id", "country")
    totals = sum_measures(totals, "country", "product_id")
    totals = join_dimension(totals, star_schema.dim_products, "product_id", "category")
    totals = sum_measures(totals, "country", "category")
    return totals.withColumn("usd_amount", F.col("usd_amount").cast("decimal(38,2)"))
