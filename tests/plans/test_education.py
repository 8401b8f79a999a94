import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import forest
from tests.support.building import create_df
from tests.support.comparing import (
    assert_matches_sql,
    assert_rows,
    run_sql,
    sql_rows,
    values,
)
from tierline.plans.education import (
    cleaning,
    gold,
    ingest,
    models,
    queries,
    scoring,
    sql,
)
from tierline.sources.columns import to_ddl
from tierline.sources.scratch import materialize
from tierline.sources.table import Table

HEADER = "school_id,academic_year,district,grade,gender"

# Maps each gold table to its reference query and the columns to select from that query.
STORED_REPORTS = {
    "yearly_enrollment": (sql.YEAR_TRENDS, "academic_year, total_enrollment"),
    "average_score_by_year": (sql.YEAR_TRENDS, "academic_year, avg_exam_score"),
    "learning_growth_by_year": (sql.YEAR_TRENDS, "academic_year, avg_learning_growth"),
    "gender_enrollment": (sql.GENDER_ENROLLMENT, "*"),
    "grade_enrollment": (sql.GRADE_ENROLLMENT, "*"),
    "district_enrollment": (sql.DISTRICT_SCORECARD, "district, total_enrollment"),
    "pass_rate_by_district": (sql.DISTRICT_SCORECARD, "district, avg_pass_rate"),
    "attendance_vs_performance": (
        sql.DISTRICT_SCORECARD,
        "district, avg_attendance, avg_exam_score",
    ),
    "skill_index_by_district": (sql.DISTRICT_SCORECARD, "district, avg_skill_index"),
    "urban_rural_comparison": (
        sql.DISTRICT_RESOURCES,
        "district, avg_enrollment, avg_pass_rate, avg_digital_access, avg_skill_index",
    ),
    "resource_efficiency": (
        sql.DISTRICT_RESOURCES,
        "district, avg_student_teacher_ratio, avg_pass_rate, avg_learning_growth",
    ),
    "district_performance_gap": (sql.DISTRICT_PERFORMANCE_GAP, "*"),
    "district_growth_momentum": (sql.DISTRICT_GROWTH_MOMENTUM, "*"),
    "school_performance": (sql.SCHOOL_PERFORMANCE, "* EXCLUDE (avg_enrollment)"),
    "enrollment_vs_performance": (
        sql.SCHOOL_PERFORMANCE,
        "school_id, school_name, district, academic_year, avg_enrollment, avg_pass_rate",
    ),
    "high_performing_schools": (sql.HIGH_PERFORMING_SCHOOLS, "*"),
    "dropout_risk": (sql.DROPOUT_RISK, "*"),
    "school_ranking": (sql.SCHOOL_RANKING, "*"),
    "school_stability": (sql.SCHOOL_STABILITY, "*"),
    "school_improvement_vs_decline": (
        sql.SCHOOL_TRAJECTORY,
        "* EXCLUDE (trajectory_type)",
    ),
    "learning_trajectory": (sql.SCHOOL_TRAJECTORY, "*"),
    "early_warning_indicators": (
        sql.SCHOOL_EARLY_WARNING,
        "* EXCLUDE (avg_pass_rate, avg_learning_growth)",
    ),
    "remedial_impact": (
        sql.SCHOOL_EARLY_WARNING,
        "* EXCLUDE (avg_attendance, avg_exam_participation)",
    ),
}


def sql_columns(data_dir, query):
    columns, rows = run_sql(data_dir, query)
    return {
        name: [row[index] for row in rows] for index, (name, _) in enumerate(columns)
    }


def assert_near_quantile(estimate, count, population, quantile):
    population = np.round(
        [x for x in population if x is not None and not np.isnan(x)], 9
    )
    assert count == len(population) and (estimate is None) == (count == 0)
    if count:
        assert (population < np.round(estimate, 9)).sum() <= (
            quantile + 0.01
        ) * count + 1
        assert (population > np.round(estimate, 9)).sum() <= (
            1.01 - quantile
        ) * count + 1


def test_aliases_match_full_cleaned_names_and_do_not_chain(spark):
    names = [" north end", "North", "North Ending", None]
    raw_df = create_df(
        spark, "grade int, district string", [(1, name) for name in names]
    )
    cleaned_df = cleaning.clean(raw_df, aliases={"North End": "North", "North": "Pole"})
    assert_rows(cleaned_df, [(1, "North"), (1, "Pole"), (1, "North Ending"), (1, None)])


def test_gold_tables_have_expected_columns_and_values(spark, lake, sample_dir):
    gold.build_all(
        lake, materialize(cleaning.clean(queries.read_records(spark, sample_dir)))
    )
    features = {
        "enrollment_feature_importance": models.GROWTH_FEATURES,
        "dropout_features": models.RISK_FEATURES,
    }
    assert {*STORED_REPORTS, *features} == set(gold.REPORTS) and len(gold.REPORTS) == 25
    for name, (query, columns) in STORED_REPORTS.items():
        gold_df = lake.read(gold.table_name(name))
        assert_matches_sql(gold_df, sample_dir, f"SELECT {columns} FROM ({query})")
    for name, expected in features.items():
        gold_df = lake.read(gold.table_name(name))
        importances = dict(gold_df.collect())
        assert gold_df.columns == ["feature", "importance"] and set(importances) == set(
            expected
        )
        assert sum(importances.values()) == pytest.approx(100)


def test_risk_level_boundaries(spark):
    def make_row(risk):
        safe_pct = 100 * (1 - risk)
        return (safe_pct, safe_pct, safe_pct / 100, safe_pct, safe_pct, 100 * risk)

    rows = [*map(make_row, (0.35, 0.3499, 0.2, 0.1999)), (None, 0, 0, 0, 0, 100)]
    factors_df = create_df(
        spark, to_ddl(dict.fromkeys(scoring.RISK_FACTORS, "double")), rows
    )
    levels = values(scoring.dropout_risk(factors_df), "risk_level")
    assert levels == ["High", "Medium", "Medium", "Low", "Low"]


def test_trajectory_type_boundaries(spark):
    expected = {
        0.41 - 0.3: "Fast Improver",
        0.4 - 0.3: "Slow Improver",
        0.32 - 0.3: "Stagnant",
        0.3 - 0.32: "Stagnant",
        0.3 - 0.33: "Declining",
        None: "Stagnant",
    }
    schema = (
        "school_id string, first_year int, last_year int, learning_growth_change double"
    )
    schools_df = create_df(
        spark, schema, [("S", 2020, 2021, change) for change in expected]
    )
    result_df = scoring.trajectory(schools_df).select(
        "learning_growth_change", "trajectory_type"
    )
    assert dict(result_df.collect()) == expected


@pytest.mark.parametrize(
    "high, labels", [((), [1, 0, 0, 0]), (["avg_remedial"], [1, 0, 0, 1])]
)
def test_risk_labels_flag_bottom_quartile_unless_high_values_indicate_risk(
    spark, high, labels
):
    df = create_df(
        spark, "school_id string, x double", [("a", 1), ("b", 2), ("c", 4), ("d", 8)]
    )
    schools_df = df.withColumns(dict.fromkeys(models.RISK_FEATURES, F.col("x")))
    assert (
        values(models.with_risk_labels(schools_df, high).orderBy("x"), "dropout_risk")
        == labels
    )


def test_placeholder_indicators_are_uniform_independent_and_deterministic(
    spark, sample_dir
):
    metrics_pdf = (
        queries.seeded_metrics(spark, sample_dir).orderBy("record_id").toPandas()
    )
    sampling_error = 1 / np.sqrt(len(metrics_pdf))
    for name, (low, high, decimals) in ingest.PLACEHOLDER_RANGES.items():
        assert metrics_pdf[name].between(low, high).all()
        assert metrics_pdf[name].equals(metrics_pdf[name].round(decimals))
        bin_freqs = np.histogram(metrics_pdf[name], bins=4, range=(low, high))[0] / len(
            metrics_pdf
        )
        assert np.abs(bin_freqs - 0.25).max() <= 0.02 + 2.5 * sampling_error
    correlations = metrics_pdf[list(ingest.PLACEHOLDER_RANGES)].corr().to_numpy()
    assert np.abs(np.triu(correlations, 1)).max() <= 5 * sampling_error
    assert metrics_pdf.fail_percentage.equals(
        (100 - metrics_pdf.pass_percentage).round(1)
    )

    ids_df = spark.createDataFrame(metrics_pdf[["record_id"]]).repartition(3)
    rerun_df = (
        ingest.with_placeholder_indicators(ids_df)
        .select(*metrics_pdf.columns)
        .orderBy("record_id")
    )
    assert rerun_df.toPandas().equals(metrics_pdf)


def assert_matches_brute_force(
    result_df, data_dir, query, features, label, **forest_params
):
    non_null_query = f"FROM ({query}) WHERE COLUMNS(*) IS NOT NULL ORDER BY ALL"
    training = sql_columns(data_dir, non_null_query)
    matrix = np.transpose([training[name] for name in features])
    expected = dict(
        zip(features, forest.importances(matrix, training[label], **forest_params))
    )
    actual = dict(result_df.collect())
    assert actual == pytest.approx(expected, abs=10)
    assert sum(actual.values()) == pytest.approx(100)


def test_growth_importances_match_brute_force_forest(spark, sample_dir):
    result_df = queries.growth_feature_importance(spark, sample_dir)
    training_args = (sql.ENROLLMENT_GROWTH, models.GROWTH_FEATURES, "enrollment_growth")
    assert_matches_brute_force(
        result_df, sample_dir, *training_args, depth=4, per_split=8
    )


def test_risk_importances_match_brute_force_forest(spark, sample_dir):
    result_df = queries.risk_feature_importance(spark, sample_dir)
    training_args = (sql.QUARTILE_RISK_LABELS, models.RISK_FEATURES, "dropout_risk")
    assert_matches_brute_force(
        result_df, sample_dir, *training_args, depth=5, per_split=3
    )


def test_growth_model_outperforms_best_single_feature_linear_fit(spark, sample_dir):
    growth = sql_columns(sample_dir, sql.ENROLLMENT_GROWTH)
    observed = growth["enrollment_growth"]
    correlations = [
        np.corrcoef(growth[name], observed)[0, 1] for name in models.GROWTH_FEATURES
    ]
    baseline_r2 = max(np.square(correlations))

    predictions = queries.growth_model_scores(spark, sample_dir).collect()
    expected = zip(growth["school_id"], growth["academic_year"], observed)
    assert_rows((row[:3] for row in predictions), expected)
    assert all(
        min(observed) <= row.predicted_growth <= max(observed) for row in predictions
    )
    assert (
        forest.explained_variance(*np.transpose([row[2:] for row in predictions]))
        > baseline_r2
    )


def test_risk_model_ranks_at_risk_schools_higher(spark, sample_dir):
    labels_query = f"SELECT school_id, dropout_risk FROM ({sql.QUARTILE_RISK_LABELS})"
    predictions = queries.risk_model_scores(spark, sample_dir).collect()
    expected = sql_rows(sample_dir, f"{labels_query} WHERE COLUMNS(*) IS NOT NULL")
    assert_rows((row[:2] for row in predictions), expected)
    assert all(0 <= row.risk_probability <= 1 for row in predictions)
    assert forest.pairwise_auc(*np.transpose([row[1:] for row in predictions])) >= 0.9
