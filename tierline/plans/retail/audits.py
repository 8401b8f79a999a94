"""Data quality and reconciliation audits for sales between the bronze and gold layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.times import parse_utc_time
from tierline.functions.values import first_match
from tierline.operators.dedup import DUPLICATE_COUNT_COL
from tierline.operators.joins import join_per_key
from tierline.operators.ordering import with_row_number
from tierline.operators.reshape import explode_records, tag_matches
from tierline.plans.retail import silver
from tierline.plans.retail.bronze import INGESTED_AT


def find_rebuild_drift(sales: DataFrame) -> DataFrame:
    """Return rows that incremental loading keeps in silver but a full rebuild would drop.

    Incremental loading keeps the latest valid version of each ID, plus each delivery's null-ID
    sale. A rebuild keeps only the version from the ID's latest delivery. The window input has at
    most one row per delivery and ID.
    """
    delivered_at = F.col(silver.DELIVERED_AT)
    window = Window.partitionBy("transaction_id")
    versions = silver.deduplicate_sales(sales, per_delivery=True).withColumns(
        {
            "last": F.max(delivered_at).over(window),
            "last_valid": F.max(F.when(silver.is_valid(), delivered_at)).over(window),
        }
    )
    is_retained = F.col("transaction_id").isNull() | (
        delivered_at == F.col("last_valid")
    )
    return versions.filter(
        silver.is_valid() & is_retained & (delivered_at < F.col("last"))
    ).select(
        "transaction_id",
        delivered_at,
        "store_id",
        "product_id",
        "quantity",
        "total_amount_usd",
    )


def find_late_arrivals(sales: DataFrame) -> DataFrame:
    """Count late-arriving sales per delivery and sales date.

    A row is late if its sales date is before the previous delivery's arrival date.
    ``first_seen`` counts transactions absent from all earlier deliveries, excluding corrections.
    """
    sales = sales.select(
        "transaction_id",
        F.col(INGESTED_AT).alias("arrived_at"),
        parse_utc_time(F.col("transaction_timestamp")).cast("date").alias("sales_date"),
    )
    deliveries = with_row_number(
        sales.select("arrived_at").distinct(), ["arrived_at"], "number"
    )
    cutoff_dates = deliveries.select(
        (F.col("number") + 1).alias("number"),
        F.col("arrived_at").cast("date").alias("closed_on"),
    )
    late_counts = (
        join_per_key(
            sales,
            deliveries.join(cutoff_dates, "number").drop("number"),
            ["arrived_at"],
        )
        .filter(F.col("sales_date") < F.col("closed_on"))
        .groupBy("arrived_at", "sales_date", "transaction_id")
        .count()
    )
    first_arrivals = sales.groupBy("transaction_id").agg(
        F.min("arrived_at").alias("first_arrival")
    )
    return (
        late_counts.join(first_arrivals, "transaction_id", "left")
        .groupBy("arrived_at", "sales_date")
        .agg(
            F.sum("count").alias("late_rows"),
            F.count("transaction_id").alias("late_transactions"),
            F.count_if(F.col("first_arrival") == F.col("arrived_at")).alias(
                "first_seen"
            ),
        )
        .withColumn(
            "days_late", F.datediff(F.col("arrived_at").cast("date"), "sales_date")
        )
    )


def reconcile_revenue(
    sales: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Assign each bronze sale one outcome and return the row count and revenue per outcome.

    Besides ``superseded`` and ``quarantined`` rows, this shows valid revenue excluded from reports
    because of unmatched stores or products. Sales are pre-aggregated before each join to limit
    skew, so a hot store key contributes at most one row per product and validity flag.
    """

    def sum_by(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(F.sum(c).alias(c) for c in ("kept", DUPLICATE_COUNT_COL, "revenue"))
        )

    def flag_unmatched(
        df: DataFrame, dimension: DataFrame, join_key: str, flag_col: str
    ) -> DataFrame:
        dimension_keys = (
            dimension.select(join_key).distinct().withColumn("found", F.lit(True))
        )
        return df.join(dimension_keys, join_key, "left").withColumn(
            flag_col, F.col("found").isNull()
        )

    deduplicated = silver.deduplicate_sales(sales, with_copies=True).withColumns(
        {
            "valid": silver.is_valid(),
            "kept": F.lit(1),
            "revenue": F.col("total_amount_usd"),
        }
    )
    totals = sum_by(deduplicated, "valid", "store_id", "product_id")
    totals = flag_unmatched(totals, stores, "store_id", "no_store")
    totals = sum_by(totals, "valid", "no_store", "product_id")
    totals = flag_unmatched(totals, products, "product_id", "no_product")

    is_valid = F.col("valid")
    no_store = F.col("no_store")
    no_product = F.col("no_product")
    outcome = first_match(
        [
            (~is_valid, "quarantined"),
            (no_store & no_product, "unknown_both"),
            (no_store, "unknown_store"),
            (no_product, "unknown_product"),
        ],
        default="reported",
    )
    outcome_records = [
        {
            "outcome": outcome,
            "rows": F.col("kept"),
            "usd": F.when(is_valid, F.col("revenue")),
        },
        {
            "outcome": "superseded",
            "rows": F.col(DUPLICATE_COUNT_COL) - F.col("kept"),
            "usd": None,
        },
    ]
    return (
        totals.select(explode_records(outcome_records))
        .filter(F.col("rows") > 0)
        .groupBy("outcome")
        .agg(F.sum("rows").alias("row_count"), F.sum("usd").alias("revenue_usd"))
    )


def count_quarantine_reasons(quarantine: DataFrame) -> DataFrame:
    """Count quarantined sales by delivery and reason; a sale counts once per failed rule."""
    return (
        tag_matches(quarantine, silver.get_quarantine_rules(), "reason")
        .groupBy(silver.DELIVERED_AT, "reason")
        .agg(F.count("*").alias("row_count"))
    )
