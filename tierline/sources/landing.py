"""Read batches that upstream systems deliver to a landing zone, identified by file name suffix."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tierline.sources import delimited, files
from tierline.sources.columns import (
    Columns,
    MissingColumnsError,
    to_ddl,
    create_empty_df,
)
from tierline.sources.delimited import PATH, csv_options

FILE_SUFFIX_COLUMN = "_stamp"

# Substrings of Spark's error messages for malformed records and header mismatches.
_MALFORMED_ERROR_MARKERS = (
    "MALFORMED_RECORD_IN_PARSING",
    "Malformed records",
    "CSV header",
)


@dataclass(frozen=True)
class Feed:
    """A source whose batches land at ``<landing_dir>/<name>/<name>_<suffix>.<file_format>``.

    A batch is a CSV file with a header, a JSON array of records, or a folder of such files. It
    must be moved into place atomically. ``single_line`` declares one record per line (JSON Lines,
    or CSV without quoted line breaks), which lets Spark split a large file across tasks.
    """

    name: str
    file_format: Literal["csv", "json"]
    columns: Columns
    single_line: bool = False

    def path(self, landing_dir: str, suffix: str) -> str:
        """Return the path of the batch with the given suffix."""
        return f"{landing_dir}/{self.name}/{self._file_name(suffix)}"

    def stamps(self, spark: SparkSession, landing_dir: str) -> list[str]:
        """List the suffixes of the batches in the landing zone, sorted by file name."""
        names = files.find(
            spark, f"{landing_dir}/{self.name}", self._file_name("[0-9]*")
        )
        return [name[len(self.name) + 1 : -len(self.file_format) - 1] for name in names]

    def describe_files(
        self, spark: SparkSession, landing_dir: str, suffixes: Sequence[str]
    ) -> DataFrame:
        """Return each file's path, ``fields``, ``missing`` columns and suffix in one pass.

        The path is in ``PATH`` and the suffix in ``FILE_SUFFIX_COLUMN``. A JSON field is
        present if any record in the file has it, even as an explicit null. Files with no header
        and no records are omitted.
        """
        paths = [self.path(landing_dir, suffix) for suffix in suffixes]
        if not paths:
            fields_df = create_empty_df(
                spark, {PATH: "string", "fields": "array<string>"}
            )
        elif self.file_format == "csv":
            fields_df = delimited.read_file_headers(spark, paths)
        else:
            fields_df = self._json_fields(spark, paths)
        missing = F.array_except(F.lit(list(self.columns)), "fields")
        return fields_df.withColumns(
            {"missing": missing, FILE_SUFFIX_COLUMN: self._stamp(F.col(PATH))}
        )

    def incomplete(
        self, suffixes: Sequence[str], file_metadata: Collection[Row]
    ) -> list[str]:
        """Return the suffixes of batches with missing columns, based on :meth:`describe_files`."""
        incomplete_suffixes = {
            row[FILE_SUFFIX_COLUMN] for row in file_metadata if row.missing
        }
        if self.file_format == "csv":
            incomplete_suffixes |= set(suffixes) - {
                row[FILE_SUFFIX_COLUMN] for row in file_metadata
            }
        return [suffix for suffix in suffixes if suffix in incomplete_suffixes]

    def count_records(
        self, spark: SparkSession, landing_dir: str, suffixes: Sequence[str]
    ) -> DataFrame:
        """Return ``record_count`` by ``PATH`` for files with records, ignoring schema."""
        if not suffixes:
            return create_empty_df(spark, {PATH: "string", "record_count": "bigint"})
        options = self._options() | {"mode": "PERMISSIVE", "enforceSchema": True}
        paths = [self.path(landing_dir, suffix) for suffix in suffixes]
        df = spark.read.load(paths, self.file_format, "any_field string", **options)
        path_col = F.col("_metadata.file_path").alias(PATH)
        return df.groupBy(path_col).agg(F.count("*").alias("record_count"))

    def read(
        self,
        spark: SparkSession,
        landing_dir: str,
        suffixes: Sequence[str],
        file_metadata: Collection[Row] | None = None,
    ) -> DataFrame:
        """Read only the given batches, adding each row's batch suffix as ``FILE_SUFFIX_COLUMN``.

        Each CSV file is read using its own header, and extra columns are kept as strings. Pass
        collected :meth:`describe_files` rows as ``file_metadata`` to avoid repeating that scan.
        """
        paths = [self.path(landing_dir, suffix) for suffix in suffixes]
        df = create_empty_df(spark, {**self.columns, PATH: "string"})
        if paths and self.file_format == "json":
            df = spark.read.load(paths, "json", to_ddl(self.columns), **self._options())
            df = df.withColumn(PATH, F.col("_metadata.file_path"))
        elif paths:
            if file_metadata is None:
                file_metadata = self.describe_files(
                    spark, landing_dir, suffixes
                ).collect()
            if incomplete_suffixes := self.incomplete(suffixes, file_metadata):
                raise MissingColumnsError(
                    f"{self.name} {', '.join(incomplete_suffixes)}: a file lacks columns"
                )
            requested_suffixes = set(suffixes)
            header_groups = delimited.group_by_header(
                row
                for row in file_metadata
                if row[FILE_SUFFIX_COLUMN] in requested_suffixes
            )
            if len(header_groups) == 1:
                header_groups = dict.fromkeys(header_groups, paths)
            df = delimited.read_header_groups(
                spark, header_groups, self.columns, self.single_line
            )
        return df.withColumn(FILE_SUFFIX_COLUMN, self._stamp(F.col(PATH))).drop(PATH)

    def stream(self, spark: SparkSession, landing_dir: str) -> DataFrame:
        """Stream files as they arrive. CSV columns must be in their declared order."""
        df = stream_files(
            spark,
            self.path(landing_dir, "[0-9]*"),
            self.file_format,
            self.columns,
            self._options(),
        )
        return df.withColumn(
            FILE_SUFFIX_COLUMN, self._stamp(F.col("_metadata.file_path"))
        )

    def _options(self) -> dict[str, str | bool]:
        if self.file_format == "csv":
            return csv_options(self.single_line)
        return {"multiLine": not self.single_line, "mode": "FAILFAST"}

    def _json_fields(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        # A variant stores an explicit JSON null as a value, so only missing fields are SQL NULL.
        variant_schema = to_ddl(dict.fromkeys(self.columns, "variant"))
        options = self._options() | {"mode": "PERMISSIVE"}
        df = spark.read.load(paths, "json", variant_schema, **options)
        present_fields = (F.when(F.count(name) > 0, name) for name in self.columns)
        path_col = F.col("_metadata.file_path").alias(PATH)
        return df.groupBy(path_col).agg(
            F.array_compact(F.array(*present_fields)).alias("fields")
        )

    def _file_name(self, suffix: str) -> str:
        return f"{self.name}_{suffix}.{self.file_format}"

    def _stamp(self, path_col: Column) -> Column:
        after_prefix = F.substring_index(path_col, f"/{self.name}/{self.name}_", -1)
        return F.substring_index(after_prefix, f".{self.file_format}", 1)


def is_malformed_input(error: Exception) -> bool:
    """Return whether an error is due to malformed input, not a cluster or storage failure."""
    return any(marker in str(error) for marker in _MALFORMED_ERROR_MARKERS)


def stream_files(
    spark: SparkSession, path: str, file_format: str, schema: Columns, options: dict
) -> DataFrame:
    """Stream files as they arrive, regardless of modification time.

    With the default ``maxFileAge``, Spark skips files over a week older than the latest one seen.
    """
    reader = spark.readStream.format(file_format).schema(to_ddl(schema))
    return reader.options(**options, maxFileAge="36500d").load(path)
