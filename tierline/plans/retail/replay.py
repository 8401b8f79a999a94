"""Reprocess quarantined sales once a missing exchange rate is available, without reading bronze."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.values import first_match, holds, lookup_value
from tierline.operators.changes import upsert_into_table
from tierline.operators.joins import null_safe_join
from tierline.plans.retail import silver
from tierline.plans.retail.silver import DELIVERED_AT
from tierline.sources.columns import conform_to_schema
from tierline.sources.lake import Lake
from tierline.sources.scratch import materialize

LOG_NAME = "silver.sales_replay"
RELEASED = "released"
SUPERSEDED = "superseded"
STILL_INVALID = "still_invalid"

# Sales with a null ID are joined on delivery time; deduplication leaves at most one per delivery.
_MATCH_KEYS = ["transaction_id", "anonymous_in"]


def replay_quarantine(lake: Lake, added_rates: Mapping[str, Decimal]) -> DataFrame:
    """Revalidate quarantined rows with additional rates and return them with their ``outcome``.

    Rows that now pass are upserted into silver unless superseded by a later delivery. Silver ends
    up as if the rates had always been available, and only invalid rows remain quarantined. The
    watermark is unchanged. An interrupted or completed replay is safe to rerun.
    """
    with lake.log.failures_of(LOG_NAME):
        for currency, rate in added_rates.items():
            if not 0 < rate < 10 or rate != round(rate, 3):
                raise ValueError(
                    f"the rate of {currency} does not fit a decimal(4,3): {rate}"
                )
        sales_table = silver.get_sales_table(lake)
        quarantine_table = lake.table(silver.QUARANTINE_TABLE)
        classified = materialize(
            _assign_outcomes(
                _recompute_amounts(quarantine_table.read(), added_rates),
                sales_table.read(),
            )
        )
        outcome_counts = dict(classified.groupBy("outcome").count().collect())
        if RELEASED in outcome_counts:
            pending = classified.filter(
                (F.col("outcome") == RELEASED) & ~F.col("in_silver")
            )
            released = silver.with_bucket(silver.stamp(pending.select(*silver.SALES)))
            upsert_into_table(
                sales_table, released, ["transaction_id"], check_keys=False
            )
        if outcome_counts.keys() - {STILL_INVALID}:
            still_invalid = classified.filter(F.col("outcome") == STILL_INVALID)
            quarantine_table.replace(still_invalid.select(*silver.STORED_SALES_SCHEMA))
    lake.log.succeeded(LOG_NAME, outcome_counts.get(RELEASED, 0))
    return classified.drop("in_silver")


def _recompute_amounts(
    sales: DataFrame, added_rates: Mapping[str, Decimal]
) -> DataFrame:
    added_rate = lookup_value(F.col("currency"), added_rates).cast(
        silver.SALES["exchange_rate"]
    )
    rate = F.coalesce("exchange_rate", added_rate)
    updated_columns = {
        "exchange_rate": rate,
        "total_amount_usd": F.col("total_amount_corrected") * rate,
    }
    return conform_to_schema(
        sales.withColumns(updated_columns), silver.STORED_SALES_SCHEMA
    )


def _assign_outcomes(quarantined: DataFrame, silver_sales: DataFrame) -> DataFrame:
    """Assign each row an outcome. A key has at most one row per delivery, so there are no hot keys."""

    def with_match_keys(sales: DataFrame) -> DataFrame:
        fallback_key = F.when(F.col("transaction_id").isNull(), F.col(DELIVERED_AT))
        return sales.withColumn("anonymous_in", fallback_key)

    existing = with_match_keys(silver_sales).select(
        *_MATCH_KEYS, F.col(DELIVERED_AT).alias("held_from")
    )
    valid_delivery_ts = F.when(silver.is_valid(), F.col(DELIVERED_AT))
    latest_valid_ts = F.greatest(
        "held_from", F.max(valid_delivery_ts).over(Window.partitionBy(*_MATCH_KEYS))
    )
    rules = [
        (~silver.is_valid(), STILL_INVALID),
        (latest_valid_ts > F.col(DELIVERED_AT), SUPERSEDED),
    ]
    return null_safe_join(
        with_match_keys(quarantined), existing, _MATCH_KEYS, "left"
    ).select(
        *silver.STORED_SALES_SCHEMA,
        first_match(rules, RELEASED).alias("outcome"),
        holds(F.col("held_from") == F.col(DELIVERED_AT)).alias("in_silver"),
    )
