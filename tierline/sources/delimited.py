"""Read CSV files with headers by column name, using a declared or inferred schema.

Quoted values may contain line breaks, which makes a file unsplittable: one task must read it
all. Set ``single_line`` for sources that never write them so Spark can split large files across
tasks. The flag has no other effect and is never inferred from file size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tierline.functions import text
from tierline.sources import files
from tierline.sources.columns import Columns, to_ddl, quoted, require_columns
from tierline.sources.inference import with_inferred_types
from tierline.steps import map_concurrently

# File or folder paths grouped by header. All files in a folder must share that header.
PathsByHeader = Mapping[tuple[str, ...], Sequence[str]]

PATH = "_path"

_NULL_SENTINEL = "\uffffno value\uffff"


def csv_options(single_line: bool = False) -> dict[str, str | bool]:
    """Return reader options that preserve RFC 4180 values and fail fast on malformed input."""
    return {
        "header": True,
        "escape": '"',
        "multiLine": not single_line,
        # With a custom null sentinel, an empty field is null but "" stays an empty string.
        "nullValue": _NULL_SENTINEL,
        # Validate each file's header instead of applying the schema by position.
        "enforceSchema": False,
        "mode": "FAILFAST",
    }


def read_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Return the column names of a CSV file, or of a folder of files with the same header."""
    return tuple(spark.read.options(**csv_options()).csv(path).columns)


def read_file_headers(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return ``PATH`` and the header ``fields`` for every non-empty file in one pass."""
    lines_df = spark.read.text(list(paths)).filter(
        "_metadata.file_block_start = 0 AND value <> ''"
    )
    numbered_df = lines_df.select(
        F.col("_metadata.file_path").alias(PATH),
        "value",
        F.monotonically_increasing_id().alias("place"),
    )
    headers_df = numbered_df.groupBy(PATH).agg(F.min_by("value", "place").alias("line"))
    fields = F.transform(text.split_csv_line(F.col("line")), text.unquote)
    return headers_df.select(PATH, fields.alias("fields"))


def group_by_header(headers: Iterable[Row]) -> PathsByHeader:
    """Group the paths from :func:`read_file_headers` by header for :func:`read_header_groups`."""
    header_groups = defaultdict(list)
    for row in headers:
        header_groups[tuple(row.fields)].append(files.escape_glob(unquote(row[PATH])))
    return dict(sorted(header_groups.items(), key=lambda group: min(group[1])))


def read_header_groups(
    spark: SparkSession,
    header_groups: PathsByHeader,
    schema: Columns,
    single_line: bool = False,
) -> DataFrame:
    """Read files with one scan per distinct header and union the results.

    The output has the declared columns, any extra columns as strings, and ``PATH``.
    """

    def read_group(header: tuple[str, ...]) -> DataFrame:
        require_columns(header, schema, header_groups[header][0])
        file_schema = {name: schema.get(name, "string") for name in header}
        # Only string columns can contain line breaks.
        options = csv_options(single_line or "string" not in file_schema.values())
        df = (
            spark.read.schema(to_ddl(file_schema))
            .options(**options)
            .csv(list(header_groups[header]))
        )
        path_col = F.col("_metadata.file_path").alias(PATH)
        return df.select(*map(quoted, {**schema, **file_schema}), path_col)

    dfs = map(read_group, header_groups)
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: Columns,
    single_line: bool = False,
    keep_others: bool = False,
) -> DataFrame:
    """Read the declared columns by name from files, or folders of files with the same header.

    Column order may vary between paths, and ``keep_others`` retains extra columns as strings.
    A missing path, missing column or type mismatch raises an error.
    """
    paths = [paths] if isinstance(paths, str) else paths
    header_groups = defaultdict(list)
    for path, header in zip(
        paths, map_concurrently(spark, lambda path: read_header(spark, path), paths)
    ):
        header_groups[header].append(path)
    df = read_header_groups(spark, header_groups, schema, single_line)
    return df.drop(PATH) if keep_others else df.select(*schema)


def infer_csv(spark: SparkSession, path: str, single_line: bool = False) -> DataFrame:
    """Read a CSV file or folder, inferring each column's type from all of its values.

    Headers may differ between files. Empty strings become null. Raises an error if the path
    does not exist or no header is found.
    """
    header_groups = group_by_header(read_file_headers(spark, [path]).collect())
    if not header_groups:
        raise FileNotFoundError(f"there is no CSV header at {path}")
    if len(header_groups) == 1:
        header_groups = dict.fromkeys(header_groups, [path])
    return with_inferred_types(
        read_header_groups(spark, header_groups, {}, single_line).drop(PATH)
    )


def create_csv_view(
    spark: SparkSession, view_name: str, path: str, schema: Columns
) -> DataFrame:
    """Register a typed temporary view directly over CSV files and return its DataFrame."""
    df = read_csv(spark, path, schema)
    df.createOrReplaceTempView(view_name)
    return df
