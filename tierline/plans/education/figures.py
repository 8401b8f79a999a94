"""Report metrics, each defined once and reused at every aggregation level."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

YEAR_KEYS = ("academic_year",)
DISTRICT_KEYS = ("district",)
SCHOOL_KEYS = ("school_id", "school_name", "district")
SCHOOL_YEAR_KEYS = (*SCHOOL_KEYS, *YEAR_KEYS)


def _sample_stddev(measure: str) -> Column:
    """Return the sample standard deviation, forced to 0 on constant input to avoid float error."""
    return F.stddev_samp(measure) * (F.min(measure) < F.max(measure)).cast("int")


def _first_to_last_change(measure: str) -> Column:
    """Return the last value minus the first, ordered by year and then ingestion order."""
    sort_key = F.struct("academic_year", "record_id")
    return F.max_by(measure, sort_key) - F.min_by(measure, sort_key)


# Every mean is unweighted over records: a small class counts as much as a large one.
METRICS: dict[str, tuple[Callable[[str], Column], str]] = {
    "total_enrollment": (F.sum, "enrolled_students"),
    "avg_enrollment": (F.avg, "enrolled_students"),
    "avg_exam_score": (F.avg, "avg_exam_score"),
    "avg_pass_rate": (F.avg, "pass_percentage"),
    "avg_attendance": (F.avg, "attendance_rate"),
    "avg_learning_growth": (F.avg, "learning_growth_index"),
    "avg_skill_index": (F.avg, "skill_index"),
    "avg_digital_access": (F.avg, "digital_access_percentage"),
    "avg_remedial": (F.avg, "remedial_percentage"),
    "avg_exam_participation": (F.avg, "exam_participation_rate"),
    "avg_scholarship": (F.avg, "scholarship_percentage"),
    "avg_student_teacher_ratio": (F.avg, "student_teacher_ratio"),
    "best_school_pass_rate": (F.max, "pass_percentage"),
    "worst_school_pass_rate": (F.min, "pass_percentage"),
    "exam_mean_score": (F.avg, "avg_exam_score"),
    "exam_standard_deviation_score": (_sample_stddev, "avg_exam_score"),
    "mean_pass_rate": (F.avg, "pass_percentage"),
    "pass_rate_standard_deviation": (_sample_stddev, "pass_percentage"),
    "first_year": (F.min, "academic_year"),
    "last_year": (F.max, "academic_year"),
    "pass_rate_change": (_first_to_last_change, "pass_percentage"),
    "learning_growth_change": (_first_to_last_change, "learning_growth_index"),
    "skill_index_change": (_first_to_last_change, "skill_index"),
}


def aggregate_metrics(
    cleaned_df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Compute the named metrics per group of cleaned records. Null keys form their own groups."""
    definitions = ((name, *METRICS[name]) for name in metrics)
    return cleaned_df.groupBy(*keys).agg(
        *(agg_func(measure).alias(name) for name, agg_func, measure in definitions)
    )
