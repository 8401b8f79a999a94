"""Gold layer: revenue by day, month, product and store.

All metrics are additive, so reports can be fully recomputed or updated incrementally from changes
in silver. Order counts are additive too, because transaction IDs are unique in silver. Sales are
aggregated before dimension joins to avoid skew from a high-volume store or product.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.operators.totals import compute_totals, refresh_totals
from tierline.plans.retail import silver
from tierline.sources.lake import Lake
from tierline.sources.table import TableVersion
from tierline.steps import map_concurrently

REVENUE_COLUMN = "total_revenue_usd"


@dataclass(frozen=True)
class Report:
    """Metrics grouped by key. An optional dimension join adds attributes and drops unmatched keys."""

    table_name: str
    keys: tuple[str, ...]
    figures: tuple[str, ...]
    dimension_table: str | None = None
    attributes: tuple[str, ...] = ()

    def compute(
        self, sales: DataFrame, dimension: DataFrame | None = None
    ) -> DataFrame:
        """Compute the report from all silver sales."""
        return self._from_totals(
            compute_totals(sales, self._keys(), _sums()), dimension
        )

    def follow(self, lake: Lake, dimension: DataFrame | None = None) -> DataFrame:
        """Incrementally refresh the stored totals from silver changes, then build the report."""
        totals_table = lake.table(f"{self.table_name}_totals")
        totals = refresh_totals(
            totals_table, silver.get_sales_table(lake), self._keys(), _sums()
        )
        return self._from_totals(totals, dimension)

    def _keys(self) -> dict[str, Column]:
        sales_date = F.col("transaction_ts_utc").cast("date")
        date_cols = {
            "sales_date": sales_date,
            "year": F.year(sales_date),
            "month": F.month(sales_date),
        }
        return {key: date_cols.get(key, F.col(key)) for key in self.keys}

    def _from_totals(self, totals: DataFrame, dimension: DataFrame | None) -> DataFrame:
        if self.dimension_table:
            totals = totals.join(
                dimension.select(*self.keys, *self.attributes), list(self.keys)
            )
        return totals.withColumns(_build_metric_expressions()).select(
            *self.keys, *self.attributes, *self.figures
        )


DAILY_SALES = Report(
    "gold.daily_sales", ("sales_date",), ("total_orders", REVENUE_COLUMN)
)
MONTHLY_REVENUE = Report("gold.monthly_revenue", ("year", "month"), (REVENUE_COLUMN,))
PRODUCT_PERFORMANCE = Report(
    "gold.product_performance",
    keys=("product_id",),
    figures=("total_quantity_sold", REVENUE_COLUMN),
    dimension_table=silver.PRODUCTS_TABLE,
    attributes=("product_name", "category", "brand"),
)
STORE_REVENUE = Report(
    "gold.store_revenue",
    keys=("store_id",),
    figures=(REVENUE_COLUMN, "total_transactions"),
    dimension_table=silver.STORES_TABLE,
    attributes=("store_name", "region", "country"),
)
REPORTS = (DAILY_SALES, MONTHLY_REVENUE, PRODUCT_PERFORMANCE, STORE_REVENUE)


def publish_all(lake: Lake, incrementally: bool = False) -> None:
    """Overwrite the four gold tables from silver. A failure in one does not stop the others."""

    def overwrite_report(report: Report) -> TableVersion:
        dimension = (
            lake.read(report.dimension_table) if report.dimension_table else None
        )
        if incrementally:
            df = report.follow(lake, dimension)
        else:
            df = report.compute(lake.read(silver.SALES_TABLE), dimension)
        return lake.table(report.table_name).replace(df)

    def publish(report: Report) -> None:
        lake.log.record(report.table_name, lambda: overwrite_report(report))

    map_concurrently(lake.spark, publish, REPORTS)


def _sums() -> dict[str, Column]:
    return {
        "transactions": F.col("transaction_id").isNotNull().cast("int"),
        "units": F.col("quantity"),
        "priced_sales": F.col("total_amount_usd").isNotNull().cast("int"),
        "amount_usd": F.col("total_amount_usd"),
    }


def _build_metric_expressions() -> dict[str, Column]:
    """Build report metrics. Revenue is rounded to cents only here and is null if all amounts are null."""
    return {
        "total_orders": F.col("transactions"),
        "total_transactions": F.col("transactions"),
        "total_quantity_sold": F.col("units"),
        REVENUE_COLUMN: F.when(F.col("priced_sales") > 0, F.col("amount_usd")).cast(
            "decimal(38,2)"
        ),
    }
