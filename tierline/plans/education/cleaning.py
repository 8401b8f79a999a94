"""Profiling, cleaning and validation of the combined enrollment records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.text import strip, title_case
from tierline.functions.values import clip, holds, is_out_of_range, lookup_value
from tierline.operators.imputation import impute_by_group
from tierline.operators.joins import join_per_key, null_safe_join
from tierline.operators.layout import compact
from tierline.operators.profiling import column_types, profile, without_nan
from tierline.sources.lake import Lake
from tierline.sources.records import from_records
from tierline.steps import run_concurrently

# Standardised district names and their replacements: a mapping, or a DataFrame with
# ``ALIAS_SCHEMA`` and one row per alias.
Aliases = Mapping[str, str] | DataFrame
ALIAS_SCHEMA = {"alias": "string", "target": "string"}

CLEANED_TABLE = "silver.school_enrollment"
PROFILE_TABLE = "quality.enrollment_profile"
COLUMN_TYPES_TABLE = "quality.enrollment_column_types"
VALIDATION_TABLE = "quality.enrollment_validation"

# Accepted spellings of gender, in lower case.
GENDER_MAPPING = {"m": "Male", "male": "Male", "f": "Female", "female": "Female"}

# Measures whose missing values are imputed from other records in the same grade.
MEDIAN_IMPUTED_COLUMNS = ("enrolled_students", "learning_growth_index")
MEAN_IMPUTED_COLUMNS = ("avg_exam_score", "pass_percentage", "attendance_rate")

# Inclusive valid ranges for the clipped measures and the academic year.
VALID_RANGES = {
    "avg_exam_score": (0, 100),
    "pass_percentage": (0, 100),
    "attendance_rate": (0, 100),
    "learning_growth_index": (0, 1),
}
VALID_YEARS = (2020, 2024)

_RANGE_CHECK_COLUMNS = {
    "invalid_scores": "avg_exam_score",
    "invalid_pass": "pass_percentage",
    "invalid_attendance": "attendance_rate",
    "invalid_growth": "learning_growth_index",
}


def clean(
    raw_df: DataFrame, exact_medians: bool = True, aliases: Aliases | None = None
) -> DataFrame:
    """Standardise gender and district, impute missing values by grade, then clip to valid ranges.

    Duplicates are kept. Each rule applies only if its column is present, so a caller can select
    the columns it needs, plus ``grade``, and skip the statistics of the others. A standardised
    district that matches one of the ``aliases`` is replaced by its target, non-transitively.
    """
    imputed_df = impute_by_group(
        without_nan(raw_df),
        by="grade",
        medians=[name for name in MEDIAN_IMPUTED_COLUMNS if name in raw_df.columns],
        means=[name for name in MEAN_IMPUTED_COLUMNS if name in raw_df.columns],
        exact=exact_medians,
    )
    rules = {
        "gender": lookup_value(F.lower("gender"), GENDER_MAPPING),
        "district": _standardise_district(),
        **{name: clip(F.col(name), *bounds) for name, bounds in VALID_RANGES.items()},
    }
    cleaned_df = imputed_df.withColumns(
        {name: rules[name] for name in raw_df.columns if name in rules}
    )
    if aliases is None or "district" not in raw_df.columns:
        return cleaned_df
    return _apply_aliases(cleaned_df, aliases).drop("target")


def suggest_whitespace_aliases(raw_df: DataFrame) -> DataFrame:
    """Suggest aliases that collapse consecutive spaces in district names."""
    districts_df = (
        raw_df.select("district")
        .distinct()
        .select(_standardise_district().alias("alias"))
        .distinct()
    )
    candidates_df = districts_df.filter(F.col("alias").contains("  "))
    return candidates_df.withColumn("target", F.regexp_replace("alias", " {2,}", " "))


def build_alias_report(
    raw_df: DataFrame, cleaned_df: DataFrame, aliases: Aliases
) -> DataFrame:
    """Count records, aliased records, raw spellings and enrolled students per cleaned district."""
    spellings_df = (
        raw_df.groupBy("district").count().withColumn("spelling", F.col("district"))
    )
    alias_stats_df = (
        _apply_aliases(
            spellings_df.withColumn("district", _standardise_district()), aliases
        )
        .groupBy("district")
        .agg(
            F.sum(F.nvl2("target", "count", F.lit(0))).alias("aliased_records"),
            F.count("spelling").alias("spellings"),
        )
    )
    totals_df = cleaned_df.groupBy("district").agg(
        F.count("*").alias("record_count"),
        F.sum("enrolled_students").alias("total_enrollment"),
    )
    return null_safe_join(totals_df, alias_stats_df, ["district"]).select(
        "district", "record_count", "aliased_records", "spellings", "total_enrollment"
    )


def count_violations(cleaned_df: DataFrame) -> DataFrame:
    """Return one row with the counts of missing and invalid values that remain after cleaning."""

    def count_failures(condition: Column) -> Column:
        return F.count_if(~holds(condition))

    non_null_count = sum(F.count(name) for name in cleaned_df.columns)
    return cleaned_df.agg(
        (F.count("*") * len(cleaned_df.columns) - non_null_count).alias(
            "missing_values"
        ),
        count_failures(F.col("gender").isin(*GENDER_MAPPING.values())).alias(
            "invalid_gender"
        ),
        count_failures(F.col("academic_year").between(*VALID_YEARS)).alias(
            "invalid_years"
        ),
        *(
            F.count_if(is_out_of_range(F.col(column), *VALID_RANGES[column])).alias(
                check_name
            )
            for check_name, column in _RANGE_CHECK_COLUMNS.items()
        ),
    )


def store_profile(lake: Lake, raw_df: DataFrame) -> DataFrame:
    """Store the raw records' column types and profile, and return the profile."""
    profile_df = profile(
        raw_df,
        categories=["gender", "district", "academic_year"],
        ranges=MEAN_IMPUTED_COLUMNS,
        row_id="record_id",
    )
    published_df, _ = run_concurrently(
        lake.spark,
        lambda: lake.publish(PROFILE_TABLE, profile_df),
        lambda: lake.publish(COLUMN_TYPES_TABLE, column_types(raw_df)),
    )
    return published_df


def clean_and_store(
    lake: Lake, raw_df: DataFrame, aliases: Aliases | None = None
) -> DataFrame:
    """Profile the input, overwrite and compact the cleaned table, and store its violation counts.

    Remaining violations are reported, and never fail the job.
    """
    _, transformed_df = run_concurrently(
        lake.spark,
        lambda: store_profile(lake, raw_df),
        lambda: clean(raw_df, aliases=aliases),
    )
    lake.publish(CLEANED_TABLE, transformed_df)
    compact(lake.table(CLEANED_TABLE))
    cleaned_df = lake.read(CLEANED_TABLE)
    lake.publish(VALIDATION_TABLE, count_violations(cleaned_df))
    return cleaned_df


def _standardise_district() -> Column:
    return title_case(strip(F.col("district")))


def _apply_aliases(df: DataFrame, aliases: Aliases) -> DataFrame:
    """Apply aliases to ``district``, adding a ``target`` column that is set on aliased rows."""
    if isinstance(aliases, Mapping):
        records = [dict(zip(ALIAS_SCHEMA, pair)) for pair in aliases.items()]
        aliases = from_records(df.sparkSession, records, ALIAS_SCHEMA)
    lookup_df = aliases.groupBy(F.col("alias").alias("district")).agg(
        F.min("target").alias("target")
    )
    joined_df = join_per_key(df, lookup_df, ["district"])
    return joined_df.withColumn("district", F.coalesce("target", "district"))
