"""Reports on run log entries, such as those returned by ``Lake.log.read()``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.operators.ordering import (
    PRECEDING_TOTAL_COL,
    with_row_number,
    with_running_total,
)
from tierline.sources.run_log import FAILED, SUCCESS


def list_runs(log_df: DataFrame, table_name: str | None = None) -> DataFrame:
    """Return log entries, latest first, optionally filtered to one table."""
    entries_df = (
        log_df
        if table_name is None
        else log_df.filter(F.col("table_name") == table_name)
    )
    return entries_df.orderBy(F.desc("processing_time"), "run_id")


def number_runs(log_df: DataFrame) -> DataFrame:
    """Add overall and per-table row numbers, starting from the latest entry."""
    numbered_df = with_row_number(
        log_df, [F.desc("processing_time"), "run_id"], "overall_position"
    )
    running_count_df = with_running_total(
        numbered_df, F.lit(1), ["overall_position"], by=["table_name"]
    )
    return running_count_df.select(
        *numbered_df.columns, (F.col(PRECEDING_TOTAL_COL) + 1).alias("table_position")
    )


def compute_table_health(log_df: DataFrame) -> DataFrame:
    """Compute each table's run counts, last success and failure, and whether it is now failing."""
    is_success = F.col("status") == SUCCESS
    is_failure = F.col("status") == FAILED
    last_success = F.max(F.when(is_success, F.col("processing_time")))
    last_failure = F.max(F.when(is_failure, F.col("processing_time")))
    return log_df.groupBy("table_name").agg(
        F.count("*").alias("runs"),
        F.count_if(is_failure).alias("failed_runs"),
        last_success.alias("last_success"),
        last_failure.alias("last_failure"),
        F.coalesce(last_failure >= last_success, last_failure.isNotNull()).alias(
            "failing"
        ),
    )
