"""Education queries over the ``school_enrollment`` and ``enrollment_lines`` datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.times import utc_now
from tierline.operators.quantiles import approximate_quantiles
from tierline.operators.reshape import union_with_label
from tierline.plans.education import cleaning, gold, ingest, models, scoring, weekly
from tierline.sources.lake import Lake
from tierline.sources.parquet import read_dataset
from tierline.sources.scratch import materialize


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the combined raw records from previous ingestion runs."""
    return read_dataset(spark, data_dir, "school_enrollment", ingest.RECORD_SCHEMA)


def _current_iso_week() -> str:
    return utc_now().strftime("%G-W%V")


def _clean_for_reports(spark: SparkSession, data_dir: str, *reports: str) -> DataFrame:
    required_cols = gold.get_required_columns(reports)
    return cleaning.clean(read_records(spark, data_dir).select(*sorted(required_cols)))


def _compute_summary(spark: SparkSession, data_dir: str, report: str) -> DataFrame:
    """Compute a report's aggregate metrics without writing its table."""
    return gold.compute_shared_summary(
        _clean_for_reports(spark, data_dir, report), [report]
    )


def _publish_metrics(spark: SparkSession, data_dir: str, *reports: str) -> DataFrame:
    """Publish reports that share grouping keys and return all their metrics in one DataFrame."""
    cleaned_df = _clean_for_reports(spark, data_dir, *reports)
    return gold.build_report_group(Lake.scratch(spark), cleaned_df, reports)


def _publish(spark: SparkSession, data_dir: str, *reports: str) -> DataFrame:
    """Publish reports that share grouping keys and return the first report."""
    lake = Lake.scratch(spark)
    gold.build_report_group(
        lake, _clean_for_reports(spark, data_dir, *reports), reports
    )
    return lake.read(gold.table_name(reports[0]))


def seeded_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate deterministic placeholder indicators for every record."""
    records_df = ingest.with_placeholder_indicators(read_records(spark, data_dir))
    return records_df.select("record_id", *ingest.INDICATORS)


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw records: size, missing values, duplicates, frequencies and ranges."""
    return cleaning.store_profile(Lake.scratch(spark), read_records(spark, data_dir))


def clean_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning stage and return the cleaned table."""
    return cleaning.clean_and_store(Lake.scratch(spark), read_records(spark, data_dir))


def district_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean with aliases for whitespace variants of district names and report usage by district."""
    raw_df = read_records(spark, data_dir)
    aliases_df = materialize(cleaning.suggest_whitespace_aliases(raw_df))
    cleaned_df = cleaning.clean(raw_df, aliases=aliases_df)
    published_df = Lake.scratch(spark).publish(cleaning.CLEANED_TABLE, cleaned_df)
    return cleaning.build_alias_report(raw_df, published_df, aliases_df)


def cleaning_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing and invalid values that remain after cleaning."""
    return cleaning.count_violations(cleaning.clean(read_records(spark, data_dir)))


def grade_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the per-grade medians used for imputation, in a single pass."""
    non_null_grade_df = read_records(spark, data_dir).filter(F.col("grade").isNotNull())
    medians_df = approximate_quantiles(
        non_null_grade_df, cleaning.MEDIAN_IMPUTED_COLUMNS, 0.5, by=["grade"]
    )
    return medians_df.withColumnRenamed("quantile", "median_estimate")


def year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish enrollment, exam score and learning growth, and return them sorted by year."""
    reports = ("yearly_enrollment", "average_score_by_year", "learning_growth_by_year")
    return _publish_metrics(spark, data_dir, *reports).orderBy("academic_year")


def gender_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish total enrollment per gender."""
    return _publish(spark, data_dir, "gender_enrollment")


def grade_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish total enrollment per grade and return it sorted by grade."""
    return _publish(spark, data_dir, "grade_enrollment").orderBy("grade")


def enrollment_vs_target(
    spark: SparkSession, data_dir: str, target: int = scoring.ANNUAL_ENROLLMENT_TARGET
) -> DataFrame:
    """Compare each year's enrollment with the annual target."""
    return scoring.compare_to_target(
        _compute_summary(spark, data_dir, "yearly_enrollment"), target
    )


def district_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish district enrollment and performance, and return them by descending enrollment."""
    reports = (
        "district_enrollment",
        "pass_rate_by_district",
        "attendance_vs_performance",
        "skill_index_by_district",
    )
    return _publish_metrics(spark, data_dir, *reports).orderBy(
        F.desc("total_enrollment")
    )


def district_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each district's enrollment, staffing, digital access and performance metrics."""
    metrics_df = _publish_metrics(
        spark, data_dir, "urban_rural_comparison", "resource_efficiency"
    )
    resource_cols = (
        "avg_enrollment",
        "avg_student_teacher_ratio",
        "avg_digital_access",
    )
    performance_cols = ("avg_pass_rate", "avg_skill_index", "avg_learning_growth")
    return metrics_df.select("district", *resource_cols, *performance_cols)


def district_performance_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gap between each district's highest and lowest pass rate."""
    return _publish(spark, data_dir, "district_performance_gap")


def district_growth_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each district's learning growth and return it sorted by district and year."""
    momentum_df = _publish(spark, data_dir, "district_growth_momentum")
    return momentum_df.orderBy("district", "academic_year")


def school_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each school's yearly performance metrics and average enrollment."""
    return _publish_metrics(
        spark, data_dir, "school_performance", "enrollment_vs_performance"
    )


def high_performing_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the school years with a high pass rate and high attendance."""
    return _publish(spark, data_dir, "high_performing_schools")


def school_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mean and standard deviation of each school's exam scores and pass rates."""
    return _publish(spark, data_dir, "school_stability")


def school_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each school's early warning indicators and remedial impact metrics."""
    return _publish_metrics(
        spark, data_dir, "early_warning_indicators", "remedial_impact"
    )


def dropout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dropout risk score and level per school and year."""
    return _publish(spark, data_dir, "dropout_risk")


def school_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the composite score, overall rank and district rank per school and year."""
    return _publish(spark, data_dir, "school_ranking")


def school_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each school's metric changes from first to last record and its trajectory type."""
    return _publish(
        spark, data_dir, "learning_trajectory", "school_improvement_vs_decline"
    )


def enrollment_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollment growth and the growth model's features per school and year."""
    return models.enrollment_growth(
        _compute_summary(spark, data_dir, "enrollment_feature_importance")
    )


def growth_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the growth model's feature importances."""
    return _publish(spark, data_dir, "enrollment_feature_importance").orderBy(
        F.desc("importance")
    )


def growth_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted enrollment growth per school and year."""
    model = models.fit_growth_model(
        _compute_summary(spark, data_dir, "enrollment_feature_importance")
    )
    predictions_df = model.score(model.rows, "predicted_growth")
    return predictions_df.select(
        *models.GROWTH_KEYS, "enrollment_growth", "predicted_growth"
    )


def quartile_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact lower quartiles of the eight labelling features across schools."""
    return models.compute_quartile_cutoffs(
        _compute_summary(spark, data_dir, "dropout_features")
    )


def quartile_cutoffs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the lower quartiles without sorting the schools."""
    return models.compute_quartile_cutoffs(
        _compute_summary(spark, data_dir, "dropout_features"), exact=False
    )


def quartile_risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label schools in the bottom quartile of any of the eight labelling features."""
    return models.with_risk_labels(
        materialize(_compute_summary(spark, data_dir, "dropout_features"))
    )


def risk_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the risk model's feature importances."""
    return _publish(spark, data_dir, "dropout_features").orderBy(F.desc("importance"))


def risk_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each school's binary risk label and predicted risk probability."""
    model = models.fit_risk_model(
        materialize(_compute_summary(spark, data_dir, "dropout_features"))
    )
    predictions_df = model.score(model.rows, "risk_probability")
    return predictions_df.select(*models.RISK_KEYS, "dropout_risk", "risk_probability")


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned table, build all 25 gold tables from it, and return their row counts."""
    lake = Lake.scratch(spark)
    cleaned_df = lake.publish(
        cleaning.CLEANED_TABLE, cleaning.clean(read_records(spark, data_dir))
    )
    gold.build_all(lake, cleaned_df)
    row_counts = {
        report: lake.read(gold.table_name(report)).agg(F.count("*").alias("row_count"))
        for report in gold.REPORTS
    }
    return union_with_label(row_counts, "table_name")
