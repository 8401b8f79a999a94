"""Scores, categories and rankings computed from aggregated metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.values import bucketize, round_for_comparison, first_match
from tierline.operators.bands import rank_in_bands
from tierline.operators.joins import join_per_key

ANNUAL_ENROLLMENT_TARGET = 500_000_000

# Minimum percentages for a school year to count as high-performing.
HIGH_PASS_RATE = 80
HIGH_ATTENDANCE = 85

# (weight, value at zero risk, value at maximum risk) for each metric in the dropout risk score.
RISK_FACTORS = {
    "avg_attendance": (0.25, 100, 0),
    "avg_pass_rate": (0.25, 100, 0),
    "avg_learning_growth": (0.15, 1, 0),
    "avg_skill_index": (0.15, 100, 0),
    "avg_digital_access": (0.10, 100, 0),
    "avg_remedial": (0.10, 0, 100),
}
# Minimum risk score for each level above Low.
RISK_LEVELS = {"High": 0.35, "Medium": 0.20}

# Weight of each metric in the school score. Growth is on a 0-1 scale; the others are 0-100.
SCORE_WEIGHTS = {
    "avg_pass_rate": 0.35,
    "avg_attendance": 0.25,
    "avg_learning_growth": 20,
    "avg_skill_index": 0.20,
}

# Thresholds on the change in learning growth, used to classify school trajectories.
FAST_CHANGE = 0.10
NOTABLE_CHANGE = 0.02


def compare_to_target(
    yearly_df: DataFrame, target: int = ANNUAL_ENROLLMENT_TARGET
) -> DataFrame:
    """Add the enrollment target, the remaining gap and the ratio achieved."""
    enrollment = F.col("total_enrollment")
    return yearly_df.withColumns(
        {
            "target": F.lit(target).cast("bigint"),
            "gap": target - enrollment,
            "achieved_ratio": F.try_divide(enrollment, F.lit(target)),
        }
    )


def performance_gap(districts: DataFrame) -> DataFrame:
    """Add the gap between the highest and lowest record-level pass rate."""
    gap = F.col("best_school_pass_rate") - F.col("worst_school_pass_rate")
    return districts.withColumn("performance_gap", gap)


def high_performers(
    school_years: DataFrame,
    pass_rate: float = HIGH_PASS_RATE,
    attendance: float = HIGH_ATTENDANCE,
) -> DataFrame:
    """Filter to school years that meet both the pass rate and attendance thresholds."""
    return school_years.filter(
        (round_for_comparison(F.col("avg_pass_rate")) >= pass_rate)
        & (round_for_comparison(F.col("avg_attendance")) >= attendance)
    )


def dropout_risk(school_years: DataFrame) -> DataFrame:
    """Add the weighted risk score and level. Any null metric gives a null score and level Low."""
    score = sum(
        weight * (F.col(metric) - best) / (worst - best)
        for metric, (weight, best, worst) in RISK_FACTORS.items()
    )
    risk_level = bucketize(
        round_for_comparison(F.col("dropout_risk_score")), RISK_LEVELS, default="Low"
    )
    return school_years.withColumn("dropout_risk_score", score).withColumn(
        "risk_level", risk_level
    )


def ranking(school_years: DataFrame) -> DataFrame:
    """Add the composite score and its overall and district ranks across all years.

    The input is scanned several times, so it should be materialized.
    """
    score = sum(weight * F.col(metric) for metric, weight in SCORE_WEIGHTS.items())
    scored_df = school_years.withColumn("school_score", score)
    rank_partitions = {"overall_rank": [], "district_rank": ["district"]}
    return rank_in_bands(
        scored_df, round_for_comparison(F.col("school_score")), rank_partitions
    )


def improvement(schools: DataFrame) -> DataFrame:
    """Drop null school IDs and recompute each ID's year range across its names and districts."""
    valid_df = schools.filter(F.col("school_id").isNotNull())
    year_ranges_df = valid_df.groupBy("school_id").agg(
        F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year")
    )
    joined_df = join_per_key(
        valid_df.drop("first_year", "last_year"), year_ranges_df, ["school_id"]
    )
    return joined_df.select(*schools.columns)


def trajectory(schools: DataFrame) -> DataFrame:
    """Apply :func:`improvement` and classify each school by its change in learning growth."""
    growth_change = round_for_comparison(F.col("learning_growth_change"))
    rules = [
        (growth_change > FAST_CHANGE, "Fast Improver"),
        (growth_change > NOTABLE_CHANGE, "Slow Improver"),
        (growth_change < -NOTABLE_CHANGE, "Declining"),
    ]
    return improvement(schools).withColumn(
        "trajectory_type", first_match(rules, "Stagnant")
    )
