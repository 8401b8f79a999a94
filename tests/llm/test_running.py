"""Tests for running the operators: CLI, single small input file, and task retries."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.llm.texts import create_documents_df, generate_prose
from tests.support.comparing import assert_rows, values
from tierline.llm import __main__ as command_line
from tierline.llm import batches, components, datasets, queries, simhash, token_files
from tierline.llm.tokenizing import Vocabulary, vocabulary_path


def test_cli_writes_output(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        ["url-verdicts", "--corpus", sample_dir, "--out", str(tmp_path / "out")]
    )
    assert (
        len(pq.read_table(tmp_path / "out"))
        == datasets.read_pages(spark, sample_dir).count()
    )


def test_single_row_group_is_split_across_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(datasets, "BYTES_WORTH_A_TASK", 1000)
    table = pa.table(
        {"doc_id": range(100), "text": [generate_prose(50, n) for n in range(100)]}
    )
    pq.write_table(table, tmp_path / "documents.parquet")
    docs = datasets.read_documents(spark, str(tmp_path)).withColumn(
        "task", F.spark_partition_id()
    )
    assert len(set(values(docs, "task"))) > 1 and sorted(
        values(docs, "doc_id")
    ) == list(range(100))


def test_task_retries_do_not_change_results(spark, tmp_path, monkeypatch):
    docs = create_documents_df(
        spark, [(n, f"{generate_prose(400, n % 20)} {n}") for n in range(100)]
    )
    vocabulary = Vocabulary(vocabulary_path(queries.STORED_VOCABULARY), by_word=True)

    def run_operators(dir_name):
        token_files.write_tokens(docs, path := str(tmp_path / dir_name), vocabulary)
        groups = simhash.find_groups(docs).select("doc_id", "component_id")
        return token_files.read_tokens(spark, path).collect(), groups.collect()

    def flaky_map_partitions(df, columns, compute):
        def compute_then_fail_once(partition):
            yield from compute(partition)
            if not TaskContext.get().attemptNumber():
                raise OSError("lost")

        return batches.map_partitions(df, columns, compute_then_fail_once)

    baseline = run_operators("calm")
    for module in (token_files, simhash, components):
        monkeypatch.setattr(module, "map_partitions", flaky_map_partitions)
    for actual, expected in zip(run_operators("stormy"), baseline):
        assert_rows(actual, expected)
