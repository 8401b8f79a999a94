"""The weekly education job: ingest, cleaning and analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.operators.joins import null_safe_join
from tierline.plans.education import cleaning, gold, ingest
from tierline.sources.lake import Lake
from tierline.steps import run_with_retries

STAGES = ("ingest", "cleaning", "analytics")
RETRIES = 2
RETRY_DELAY_SECONDS = 300


def run_weekly(
    lake: Lake,
    lines_df: DataFrame,
    week: str,
    last_stage: str = STAGES[-1],
    retry_delay: float = RETRY_DELAY_SECONDS,
    aliases: cleaning.Aliases | None = None,
) -> None:
    """Run the stages in order on an upload's lines, up to and including ``last_stage``.

    A failed stage is retried up to twice, and downstream stages run only if it succeeds. Every
    stage is idempotent, so an interrupted job can be rerun with the same ``week``.
    """
    combined_table = lake.table(ingest.COMBINED_TABLE)
    stage_fns = {
        "ingest": lambda: ingest.ingest(lake, lines_df, week),
        "cleaning": lambda: cleaning.clean_and_store(
            lake, combined_table.read(), aliases
        ),
        "analytics": lambda: gold.build_all(lake, lake.read(cleaning.CLEANED_TABLE)),
    }
    for stage in STAGES[: STAGES.index(last_stage) + 1]:
        run_with_retries(stage, stage_fns[stage], RETRIES, retry_delay)


def get_yearly_metrics(lake: Lake) -> DataFrame:
    """Return the yearly record count, enrollment and exam score from a completed run's tables."""
    metrics_df = (
        lake.read(cleaning.CLEANED_TABLE)
        .groupBy("academic_year")
        .agg(F.count("*").alias("record_count"))
    )
    for report in ("yearly_enrollment", "average_score_by_year"):
        metrics_df = null_safe_join(
            metrics_df, lake.read(gold.table_name(report)), ["academic_year"]
        )
    return metrics_df
