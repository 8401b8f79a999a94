"""Random forest models relating school indicators to enrollment growth and dropout risk.

The risk label is derived from the same indicators by a rule, so the risk model only learns that
rule. It does not predict actual dropout.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.values import any_of, round_for_comparison, holds, lookup_value
from tierline.operators.forests import Forest, fit_classifier, fit_regressor
from tierline.operators.quantiles import approximate_quantiles, exact_quantiles
from tierline.plans.education.figures import METRICS

# Growth model: training row keys, feature columns and hyperparameters.
GROWTH_KEYS = ("school_id", "academic_year")
GROWTH_FEATURES = (
    "avg_attendance",
    "avg_pass_rate",
    "avg_exam_score",
    "avg_learning_growth",
    "avg_skill_index",
    "avg_digital_access",
    "avg_scholarship",
    "avg_student_teacher_ratio",
)
GROWTH_FOREST_PARAMS = {"depth": 4, "seed": 40}

# Risk model: training row keys, feature columns and hyperparameters.
RISK_KEYS = ("school_id",)
RISK_FEATURES = (
    "avg_attendance",
    "avg_pass_rate",
    "avg_exam_score",
    "avg_learning_growth",
    "avg_skill_index",
    "avg_digital_access",
    "avg_remedial",
    "avg_exam_participation",
    "avg_student_teacher_ratio",
)
RISK_FOREST_PARAMS = {"depth": 5, "seed": 4}

LABELLING_FEATURES = tuple(name for name in RISK_FEATURES if name != "avg_exam_score")
LOWER_QUARTILE = 0.25


def enrollment_growth(school_years_df: DataFrame) -> DataFrame:
    """Add each school's enrollment growth since its previous reported year, skipping any gaps.

    Rows with no previous year, zero previous enrollment or a missing feature are dropped.
    """
    enrollment = F.coalesce("total_enrollment", F.lit(0.0))
    prev_enrollment = F.lag(enrollment).over(
        Window.partitionBy("school_id").orderBy("academic_year")
    )
    growth_df = school_years_df.dropna(subset=list(GROWTH_KEYS)).select(
        *GROWTH_KEYS,
        enrollment.alias("total_enrollment"),
        prev_enrollment.alias("prev_enrollment"),
        F.try_divide(enrollment - prev_enrollment, prev_enrollment).alias(
            "enrollment_growth"
        ),
        *GROWTH_FEATURES,
    )
    return growth_df.dropna()


def fit_growth_model(school_years_df: DataFrame) -> Forest:
    """Fit a random forest regressor to enrollment growth across all school years."""
    growth_df = enrollment_growth(school_years_df)
    return fit_regressor(
        growth_df, GROWTH_FEATURES, "enrollment_growth", **GROWTH_FOREST_PARAMS
    )


def compute_quartile_cutoffs(schools_df: DataFrame, exact: bool = True) -> DataFrame:
    """Compute the lower quartile of each labelling feature across schools."""
    quantile_fn = exact_quantiles if exact else approximate_quantiles
    indicator_by_feature = {
        feature: METRICS[feature][1] for feature in LABELLING_FEATURES
    }
    return quantile_fn(
        _drop_null_school_ids(schools_df), LABELLING_FEATURES, LOWER_QUARTILE
    ).select(
        lookup_value(F.col("column_name"), indicator_by_feature).alias("indicator"),
        F.col("value_count").alias("school_count"),
        F.col("quantile").alias("cutoff"),
    )


def with_risk_labels(
    schools_df: DataFrame, inverted_features: Collection[str] = ()
) -> DataFrame:
    """Set ``dropout_risk`` to 1 for schools in the bottom quartile of any labelling feature.

    For ``inverted_features``, where higher is riskier (e.g. class size), the top quartile is used
    instead. The input is scanned twice, so it should be materialized.
    """
    schools_df = _drop_null_school_ids(schools_df)
    signed_features = {
        name: -F.col(name) if name in inverted_features else F.col(name)
        for name in LABELLING_FEATURES
    }
    cutoffs_df = exact_quantiles(
        schools_df.withColumns(signed_features), LABELLING_FEATURES, LOWER_QUARTILE
    )
    is_at_risk = any_of(
        round_for_comparison(signed_features[cutoff.column_name])
        <= round_for_comparison(F.lit(cutoff.quantile))
        for cutoff in cutoffs_df.dropna().collect()
    )
    return schools_df.withColumn("dropout_risk", holds(is_at_risk).cast("int"))


def fit_risk_model(schools_df: DataFrame) -> Forest:
    """Fit a random forest classifier to the risk label, using schools with no missing features."""
    return fit_classifier(
        with_risk_labels(schools_df),
        RISK_FEATURES,
        "dropout_risk",
        **RISK_FOREST_PARAMS,
    )


def _drop_null_school_ids(schools_df: DataFrame) -> DataFrame:
    return schools_df.filter(F.col("school_id").isNotNull())
