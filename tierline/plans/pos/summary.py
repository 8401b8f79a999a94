"""Export a JSON sales summary: six key-to-metric maps and the high-value transactions.

An export is a folder. ``summary.json`` is a single document containing all six maps, regardless
of key cardinality: its lines are sorted and written in parallel, then concatenated as bytes. The
transactions grow with the input, so they go in ``high_value_transactions`` as JSON Lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tierline.functions.values import first_match
from tierline.operators.reshape import explode_records, union_by_name
from tierline.plans.pos import transactions as till
from tierline.sources import files
from tierline.sources.delimited import read_csv
from tierline.sources.records import from_records
from tierline.sources.scratch import materialize, new_scratch_folder
from tierline.steps import run_concurrently

SUMMARY_FILE_NAME = "summary.json"
HIGH_VALUE_SECTION = "high_value_transactions"

# The grouping key and metric column for each section.
SECTIONS = {
    "store_sales": ("store_id", "sales"),
    "average_quantity_per_product": ("product_id", "mean_quantity"),
    "product_sales": ("product_name", "sales"),
    "daily_total_sales": ("sale_date", "sales"),
    "total_by_store": ("store_id", "sales"),
    "total_by_product": ("product_id", "sales"),
}

_INDENT = "  "


def compute_metrics_by_key(transactions: DataFrame) -> DataFrame:
    """Compute ``sales`` and ``mean_quantity`` per ``key_name`` and ``entry_key``, in one pass.

    Includes all rows, even duplicates, except that metrics by product name use only complete rows.
    """
    parsed = till.parse_sale_date(transactions).withColumn(
        "product_name", F.when(till.is_complete(), F.col("product_name"))
    )
    key_names = dict.fromkeys(key_name for key_name, _ in SECTIONS.values())
    keys = (
        {"key_name": name, "entry_key": F.col(name).cast("string")}
        for name in key_names
    )
    return (
        parsed.select(explode_records(keys), "total", "quantity")
        .filter(F.col("entry_key").isNotNull())
        .groupBy("key_name", "entry_key")
        .agg(
            F.coalesce(F.sum("total"), F.lit(0)).alias("sales"),
            F.avg("quantity").alias("mean_quantity"),
        )
    )


def render_document_lines(metrics: DataFrame) -> DataFrame:
    """Render the JSON document as ordered lines: each section's header and entries, then a footer."""
    observation = Observation()
    first_keys = (
        F.min(F.when(F.col("key_name") == key_name, F.col("entry_key"))).alias(name)
        for name, (key_name, _) in SECTIONS.items()
    )
    materialized = materialize(metrics.observe(observation, *first_keys))

    def render_entry(section: str) -> Column:
        key_name, metric_col = SECTIONS[section]
        entry_json = F.to_json(F.create_map("entry_key", metric_col))
        separator = F.when(
            F.col("entry_key") == observation.get[section], " "
        ).otherwise(",")
        line = F.concat(
            F.lit(_INDENT),
            separator,
            F.substring(entry_json, 2, F.length(entry_json) - 2),
        )
        return F.when(F.col("key_name") == key_name, line)

    entries = (
        {"place": index, "line": render_entry(name)}
        for index, name in enumerate(SECTIONS)
    )
    delimiters = [
        ("}," if index else "{") + f'"{name}":{{' for index, name in enumerate(SECTIONS)
    ]
    delimiters = {
        "place": list(range(len(delimiters) + 1)),
        "line": [*delimiters, "}}"],
    }
    lines = [
        materialized.select("entry_key", explode_records(entries)).dropna(),
        from_records(
            metrics.sparkSession, delimiters, {"place": "int", "line": "string"}
        ).coalesce(1),
    ]
    return (
        union_by_name(lines)
        .orderBy("place", F.asc_nulls_first("entry_key"))
        .select("line")
    )


def export(transactions: DataFrame, folder: str) -> None:
    """Write the summary to ``folder``. Fails if an export already exists there."""
    spark = transactions.sparkSession

    def write_summary() -> None:
        parts_dir = new_scratch_folder(spark)
        render_document_lines(compute_metrics_by_key(transactions)).write.text(
            parts_dir, compression="none"
        )
        part_names = sorted(files.find(spark, parts_dir, "part-*"), key=len)
        files.concatenate_files(
            spark,
            folder,
            SUMMARY_FILE_NAME,
            (f"{parts_dir}/{name}" for name in part_names),
        )

    def write_high_value_transactions() -> None:
        high_value = till.filter_high_value(transactions)
        high_value.write.json(f"{folder}/{HIGH_VALUE_SECTION}", ignoreNullFields=False)

    run_concurrently(spark, write_high_value_transactions, write_summary)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export as ``section``, ``entry_key`` and ``value``, with high-value rows as a count."""
    line_position = F.struct(
        F.col("_metadata.file_block_start").alias("col1"),
        F.monotonically_increasing_id().alias("col2"),
    )
    lines = spark.read.text(f"{folder}/{SUMMARY_FILE_NAME}").select(
        "value", line_position.alias("place")
    )
    is_entry = F.col("value").startswith(_INDENT)
    section_boundaries = sorted(row.place for row in lines.filter(~is_entry).collect())
    after_boundary = [
        F.col("place") > F.expr(f"struct({block}L, {row_id}L)")
        for block, row_id in section_boundaries
    ]
    entry_json = F.concat(
        F.lit("{"), F.substr("value", F.lit(len(_INDENT) + 2)), F.lit("}")
    )
    entries = lines.filter(is_entry).select(
        first_match(reversed(list(zip(after_boundary, SECTIONS)))).alias("section"),
        F.explode(F.from_json(entry_json, "map<string,double>")).alias(
            "entry_key", "value"
        ),
    )
    high_value_count = spark.read.text(f"{folder}/{HIGH_VALUE_SECTION}").agg(
        F.lit(HIGH_VALUE_SECTION).alias("section"),
        F.count("*").cast("double").alias("value"),
    )
    return union_by_name([entries, high_value_count])


def run_summary_job(
    spark: SparkSession, input_path: str, output_dir: str, single_line: bool = False
) -> DataFrame:
    """Export a sales summary from POS CSV files and return the exported data."""
    export(
        read_csv(spark, input_path, till.TRANSACTION_SCHEMA, single_line), output_dir
    )
    return read_export(spark, output_dir)
