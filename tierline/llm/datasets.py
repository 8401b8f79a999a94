"""Schemas and readers for the datasets in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline.sources import files
from tierline.sources.columns import Columns
from tierline.sources.parquet import read_dataset

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
LABEL_COLUMNS = {"doc_id": "bigint", "quality": "bigint", "toxic": "bigint"}
BENCHMARK_COLUMNS = {"item_id": "bigint", "text": "string", "answer": "string"}
PAGE_COLUMNS = {"page_id": "bigint", "url": "string", "html": "string"}

ROW_GROUP_BYTES = 128 * 1024**2
BYTES_WORTH_A_TASK = 2 * 1024**2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents dataset."""
    return _read_text_dataset(spark, data_dir, "documents", DOCUMENT_COLUMNS)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: ``quality`` (0 or 1) and ``toxic`` (a grade)."""
    return read_dataset(spark, data_dir, "labels", LABEL_COLUMNS)


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items. ``answer`` is null where the dataset has none."""
    return read_dataset(spark, data_dir, "benchmark", BENCHMARK_COLUMNS)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages."""
    return _read_text_dataset(spark, data_dir, "pages", PAGE_COLUMNS)


def _read_text_dataset(
    spark: SparkSession, data_dir: str, name: str, columns: Columns
) -> DataFrame:
    """Read a dataset, repartitioning a single small file across the available cores.

    Such a file often has only one row group, which would otherwise be processed by one task.
    """
    df = read_dataset(spark, data_dir, name, columns)
    if len(df.inputFiles()) == 1:
        size_bytes = files.size_in_bytes(spark, f"{data_dir}/{name}.parquet")
        num_partitions = min(
            size_bytes // BYTES_WORTH_A_TASK, spark.sparkContext.defaultParallelism
        )
        if num_partitions > 1 and size_bytes <= ROW_GROUP_BYTES:
            return df.repartition(num_partitions)
    return df
