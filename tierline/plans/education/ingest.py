"""Ingest uploaded CSV files into the combined enrollment table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.draws import keyed_uniform
from tierline.operators.changes import overwrite_partitions
from tierline.operators.ordering import with_row_number
from tierline.sources.columns import conform_to_schema, create_empty_df, require_columns
from tierline.sources.lake import Lake
from tierline.sources.scratch import Lookup, materialize
from tierline.sources.table import BatchId, TableVersion
from tierline.sources.uploads import file_headers, parse_lines

COMBINED_TABLE = "bronze.school_enrollment"
INGESTED_FILES_TABLE = "bronze.enrollment_files"
INGESTED_FILES_SCHEMA = {
    "week": "string",
    "source_file": "string",
    "data_rows": "bigint",
}

UPLOAD_SCHEMA = {
    "school_id": "string",
    "school_name": "string",
    "academic_year": "int",
    "district": "string",
    "grade": "int",
    "gender": "string",
    "enrolled_students": "double",
    "avg_exam_score": "double",
}
# Each of these columns must appear in at least one file of an upload.
REQUIRED_COLUMNS = ("school_id", "academic_year", "district", "grade", "gender")

# Indicator columns added to the uploaded columns, in table order.
INDICATORS = (
    "median_exam_score",
    "pass_percentage",
    "fail_percentage",
    "distinction_percentage",
    "attendance_rate",
    "avg_internal_score",
    "exam_participation_rate",
    "remedial_percentage",
    "student_teacher_ratio",
    "digital_access_percentage",
    "scholarship_percentage",
    "learning_growth_index",
    "subject_pass_rate",
    "skill_index",
)
RECORD_SCHEMA = {
    "record_id": "bigint",
    **UPLOAD_SCHEMA,
    **dict.fromkeys(INDICATORS, "double"),
    "source_file": "string",
}

# (min, max, decimal places) for each randomly generated placeholder indicator.
PLACEHOLDER_RANGES = {
    "median_exam_score": (55, 95, 1),
    "pass_percentage": (65, 98, 1),
    "distinction_percentage": (5, 35, 1),
    "attendance_rate": (70, 100, 1),
    "avg_internal_score": (50, 90, 1),
    "exam_participation_rate": (75, 100, 1),
    "remedial_percentage": (5, 30, 1),
    "student_teacher_ratio": (15, 50, 1),
    "digital_access_percentage": (30, 95, 1),
    "scholarship_percentage": (10, 65, 1),
    "learning_growth_index": (0.1, 0.9, 2),
    "subject_pass_rate": (65, 98, 1),
    "skill_index": (35, 95, 1),
}
PLACEHOLDER_SEED = 40


def with_placeholder_indicators(
    records_df: DataFrame, seed: int = PLACEHOLDER_SEED
) -> DataFrame:
    """Generate the indicators missing from uploads, deterministically from ``record_id``.

    The values are synthetic. They let the reports run end to end but don't describe real schools.
    """
    placeholder_cols = {
        name: F.rint(
            keyed_uniform(F.col("record_id"), name, seed, low, high) * 10**decimals
        )
        / 10**decimals
        for name, (low, high, decimals) in PLACEHOLDER_RANGES.items()
    }
    fail_percentage = F.rint((100 - F.col("pass_percentage")) * 10) / 10
    return records_df.withColumns(placeholder_cols).withColumn(
        "fail_percentage", fail_percentage
    )


def build_structure_report(lines_df: DataFrame) -> DataFrame:
    """Check that each uploaded CSV file has the required columns and at least one data row."""
    missing_cols = _missing_columns()
    return file_headers(lines_df).select(
        "source_file",
        F.size("header").alias("column_count"),
        "data_rows",
        F.array_join(missing_cols, ",").alias("missing_columns"),
        ((F.size(missing_cols) == 0) & (F.col("data_rows") > 0)).alias("passed"),
    )


def ingest(lake: Lake, lines_df: DataFrame, week: str) -> TableVersion:
    """Append the files not yet ingested for ``week`` and record them in the file manifest.

    ``week`` is an arbitrary batch label. A file resubmitted under the same label with a different
    row count is rejected. New record IDs continue from the current maximum, in file and line order.
    """
    combined_table = lake.table(COMBINED_TABLE)
    manifest = lake.table(INGESTED_FILES_TABLE, partition_by=["week"])
    # The manifest is written first. The records are then committed with its version in the batch ID.
    writer_id = f"upload {week}"
    committed_version = combined_table.position(writer_id)
    ingested_df = (
        create_empty_df(lake.spark, INGESTED_FILES_SCHEMA)
        if committed_version is None
        else manifest.read(committed_version)
    )
    ingested_df = ingested_df.filter(F.col("week") == week)
    with lake.log.failures_of(COMBINED_TABLE):
        headers_df = materialize(file_headers(lines_df))
        _validate_structure(headers_df)
        _require_unchanged(headers_df, ingested_df)
        new_files = Lookup.of(headers_df.join(ingested_df, "source_file", "left_anti"))
    if new_files.rows.isEmpty():
        return combined_table.written(BatchId(writer_id, committed_version))

    def append_new_files() -> TableVersion:
        max_id = (
            combined_table.read().agg(F.max("record_id")).first()[0]
            if combined_table.row_count()
            else 0
        )
        parsed_df = parse_lines(lines_df, new_files, UPLOAD_SCHEMA)
        numbered_df = with_row_number(
            parsed_df, ["source_file", "line_no"], "record_id", max_id + 1
        )
        files_df = conform_to_schema(
            new_files.rows.withColumn("week", F.lit(week)), INGESTED_FILES_SCHEMA
        ).unionByName(ingested_df)
        manifest_commit = overwrite_partitions(
            manifest, F.col("week") == week, files_df
        )
        records_df = conform_to_schema(
            with_placeholder_indicators(numbered_df), RECORD_SCHEMA
        )
        return combined_table.append(
            records_df, BatchId(writer_id, manifest_commit.version)
        )

    return lake.log.record(COMBINED_TABLE, append_new_files)


def _require_unchanged(headers_df: DataFrame, ingested_df: DataFrame) -> None:
    resubmitted_df = headers_df.join(
        ingested_df.withColumnRenamed("data_rows", "rows_taken"), "source_file"
    )
    if changed_file := resubmitted_df.filter(
        F.col("data_rows") != F.col("rows_taken")
    ).first():
        raise ValueError(
            f"{changed_file.source_file} has changed since {changed_file.week} took it"
        )


def _missing_columns() -> Column:
    return F.array_except(F.lit(list(REQUIRED_COLUMNS)), "header")


def _validate_structure(headers_df: DataFrame) -> None:
    """Raise if the upload has no CSV files or rows, or a required column is missing from all files."""
    stats = headers_df.agg(
        F.count("*").alias("files"),
        F.sum("data_rows").alias("rows"),
        *(
            F.bool_or(F.array_contains("header", name)).alias(name)
            for name in REQUIRED_COLUMNS
        ),
    ).first()
    if not stats.files:
        raise FileNotFoundError("the upload has no CSV file")
    if not stats.rows:
        raise ValueError("the upload has no rows")
    present_cols = (name for name in REQUIRED_COLUMNS if stats[name])
    require_columns(present_cols, REQUIRED_COLUMNS, "every file of the upload")
