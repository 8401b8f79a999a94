"""The 25 gold tables.

Tables with the same grouping keys share one aggregation, so a full build scans the cleaned
records nine times rather than 25, reading only the required columns each time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tierline.plans.education import models, scoring
from tierline.plans.education.figures import (
    DISTRICT_KEYS,
    METRICS,
    SCHOOL_KEYS,
    SCHOOL_YEAR_KEYS,
    YEAR_KEYS,
    aggregate_metrics,
)
from tierline.sources.lake import Lake
from tierline.sources.scratch import materialize
from tierline.steps import map_concurrently


@dataclass(frozen=True)
class Report:
    """A report definition: grouping keys, metrics and an optional post-processing step.

    ``rereads`` marks a post-processing step that scans the aggregated metrics more than once.
    """

    keys: tuple[str, ...]
    figures: Sequence[str]
    finish: Callable[[DataFrame], DataFrame] | None = None
    rereads: bool = False

    def from_summary(self, summary_df: DataFrame) -> DataFrame:
        """Build the report from a summary that includes all of its metrics."""
        df = summary_df.select(*self.keys, *self.figures)
        return self.finish(df) if self.finish else df


_PERFORMANCE_METRICS = (
    "avg_exam_score",
    "avg_pass_rate",
    "avg_attendance",
    "avg_learning_growth",
    "avg_skill_index",
)
_STABILITY_METRICS = (
    "exam_mean_score",
    "exam_standard_deviation_score",
    "mean_pass_rate",
    "pass_rate_standard_deviation",
)
_CHANGE_METRICS = (
    "first_year",
    "last_year",
    "pass_rate_change",
    "learning_growth_change",
    "skill_index_change",
)
_RISK_METRICS = tuple(scoring.RISK_FACTORS)

REPORTS = {
    "yearly_enrollment": Report(YEAR_KEYS, ["total_enrollment"]),
    "average_score_by_year": Report(YEAR_KEYS, ["avg_exam_score"]),
    "learning_growth_by_year": Report(YEAR_KEYS, ["avg_learning_growth"]),
    "gender_enrollment": Report(("gender",), ["total_enrollment"]),
    "grade_enrollment": Report(("grade",), ["total_enrollment"]),
    "district_enrollment": Report(DISTRICT_KEYS, ["total_enrollment"]),
    "pass_rate_by_district": Report(DISTRICT_KEYS, ["avg_pass_rate"]),
    "attendance_vs_performance": Report(
        DISTRICT_KEYS, ["avg_attendance", "avg_exam_score"]
    ),
    "skill_index_by_district": Report(DISTRICT_KEYS, ["avg_skill_index"]),
    "urban_rural_comparison": Report(
        DISTRICT_KEYS,
        ["avg_enrollment", "avg_pass_rate", "avg_digital_access", "avg_skill_index"],
    ),
    "resource_efficiency": Report(
        DISTRICT_KEYS,
        ["avg_student_teacher_ratio", "avg_pass_rate", "avg_learning_growth"],
    ),
    "district_performance_gap": Report(
        DISTRICT_KEYS,
        ["best_school_pass_rate", "worst_school_pass_rate"],
        scoring.performance_gap,
    ),
    "district_growth_momentum": Report(
        (*DISTRICT_KEYS, *YEAR_KEYS), ["avg_learning_growth"]
    ),
    "school_performance": Report(SCHOOL_YEAR_KEYS, _PERFORMANCE_METRICS),
    "enrollment_vs_performance": Report(
        SCHOOL_YEAR_KEYS, ["avg_enrollment", "avg_pass_rate"]
    ),
    "high_performing_schools": Report(
        SCHOOL_YEAR_KEYS, _PERFORMANCE_METRICS, scoring.high_performers
    ),
    "dropout_risk": Report(SCHOOL_YEAR_KEYS, _RISK_METRICS, scoring.dropout_risk),
    "school_ranking": Report(
        SCHOOL_YEAR_KEYS, _RISK_METRICS, scoring.ranking, rereads=True
    ),
    "school_stability": Report(SCHOOL_KEYS, _STABILITY_METRICS),
    "school_improvement_vs_decline": Report(
        SCHOOL_KEYS, _CHANGE_METRICS, scoring.improvement, rereads=True
    ),
    "learning_trajectory": Report(
        SCHOOL_KEYS, _CHANGE_METRICS, scoring.trajectory, rereads=True
    ),
    "early_warning_indicators": Report(
        SCHOOL_KEYS, ["avg_attendance", "avg_exam_participation", "avg_remedial"]
    ),
    "remedial_impact": Report(
        SCHOOL_KEYS, ["avg_remedial", "avg_pass_rate", "avg_learning_growth"]
    ),
    "enrollment_feature_importance": Report(
        models.GROWTH_KEYS,
        ["total_enrollment", *models.GROWTH_FEATURES],
        lambda school_years_df: models.fit_growth_model(school_years_df).importances(),
    ),
    "dropout_features": Report(
        models.RISK_KEYS,
        models.RISK_FEATURES,
        lambda schools_df: models.fit_risk_model(schools_df).importances(),
        rereads=True,
    ),
}


def table_name(report: str) -> str:
    """Return the qualified name of a report's gold table."""
    return f"gold.{report}"


def get_required_columns(report_names: Iterable[str]) -> set[str]:
    """Return the input columns needed to clean the records and build the given reports."""
    reports = [REPORTS[name] for name in report_names]
    keys = {key for report in reports for key in report.keys}
    measures = {METRICS[metric][1] for report in reports for metric in report.figures}
    return {"record_id", "academic_year", "grade", *keys, *measures}


def compute_shared_summary(
    cleaned_df: DataFrame, report_names: Sequence[str]
) -> DataFrame:
    """Compute all metrics for the given reports, which must have the same grouping keys."""
    (keys,) = {REPORTS[name].keys for name in report_names}
    metrics = dict.fromkeys(
        metric for name in report_names for metric in REPORTS[name].figures
    )
    return aggregate_metrics(cleaned_df, keys, list(metrics))


def build_report_group(
    lake: Lake, cleaned_df: DataFrame, report_names: Sequence[str]
) -> DataFrame:
    """Overwrite gold tables that have the same grouping keys, and return their shared summary."""
    summary_df = compute_shared_summary(cleaned_df, report_names)
    if len(report_names) > 1 or REPORTS[report_names[0]].rereads:
        summary_df = materialize(summary_df)

    def publish_report(name: str) -> None:
        report = REPORTS[name]
        table = lake.table(table_name(name))
        lake.log.record(
            table_name(name), lambda: table.replace(report.from_summary(summary_df))
        )

    map_concurrently(lake.spark, publish_report, report_names)
    return summary_df


def build_all(lake: Lake, cleaned_df: DataFrame) -> None:
    """Rebuild all 25 gold tables, which includes fitting both models."""
    reports_by_keys = defaultdict(list)
    # The models take longest, so they start first.
    for name, report in reversed(REPORTS.items()):
        reports_by_keys[report.keys].append(name)
    map_concurrently(
        lake.spark,
        lambda names: build_report_group(lake, cleaned_df, names),
        reports_by_keys.values(),
    )
