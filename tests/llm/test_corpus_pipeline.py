"""Test the pipeline on a synthetic corpus containing rows for each filter stage to drop."""

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.texts import LONG_TEXT, generate_prose
from tests.support.building import create_df
from tests.support.comparing import assert_rows
from tierline.llm import datasets, queries
from tierline.llm.tokenizing import vocabulary_path
from tierline.sources.columns import to_ddl
from tierline.sources.scratch import materialize

BENCHMARK_ITEM = generate_prose(30, "item")
CLEAN_ROWS = [
    *((n, generate_prose(40 + n, n)) for n in range(80)),
    (80, LONG_TEXT),
    (None, generate_prose(50, "no id")),
]
LOW_QUALITY_ROWS = [
    (100 + n, generate_prose(60, -n).replace(" ", "### ")) for n in range(20)
] + [(120, None), (121, "")]
# "Gorblag" is a made-up insult.
TOXIC_ROWS = [
    (200 + n, generate_prose(60, n + 0.5).replace(".", " gorblag.")) for n in range(20)
]
DUPLICATE_ROWS = [
    (300, CLEAN_ROWS[5][1]),
    (301, f"{LONG_TEXT} Once more."),
    CLEAN_ROWS[7],
]
CONTAMINATED_ROWS = [
    (
        400,
        f"{generate_prose(70, 'before')} {BENCHMARK_ITEM} {generate_prose(20, 'after')}",
    )
]


def write_corpus(spark, corpus_dir, rows):
    labels = [
        (
            doc_id,
            int((doc_id, text) not in LOW_QUALITY_ROWS),
            int((doc_id, text) in TOXIC_ROWS),
        )
        for doc_id, text in rows[::2]
    ]
    for name, columns, data in (
        (
            "documents",
            datasets.DOCUMENT_COLUMNS,
            [(*row, None, "web", None) for row in rows],
        ),
        ("labels", datasets.LABEL_COLUMNS, labels),
        (
            "benchmark",
            datasets.BENCHMARK_COLUMNS,
            [(1, BENCHMARK_ITEM, None)] if rows else [],
        ),
    ):
        create_df(spark, to_ddl(columns), data).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_drops_only_its_target_rows(spark, tmp_path):
    groups = [
        LOW_QUALITY_ROWS,
        TOXIC_ROWS,
        DUPLICATE_ROWS,
        CONTAMINATED_ROWS,
        CLEAN_ROWS,
    ]
    corpus_dir = write_corpus(spark, tmp_path, sum(groups, []))
    docs = datasets.read_documents(spark, corpus_dir)
    conflicting_columns = dict.fromkeys(
        ["kept", "toxic", "root", "contaminated", "token_ids"], F.lit("extra")
    )
    for stage_number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1], start=1):
        docs = materialize(
            stage(spark, docs.withColumns(conflicting_columns), corpus_dir)
        )
        assert dict(docs.dtypes) == datasets.DOCUMENT_COLUMNS
        assert_rows(docs.select("doc_id", "text"), sum(groups[stage_number:], []))

    reference_tokenizer = SentencePieceProcessor(
        model_file=vocabulary_path(queries.PIECE_MODEL)
    )
    encoded_df = corpus_pipeline.encode(
        spark, docs.withColumns(conflicting_columns), corpus_dir
    )
    expected = [
        (doc_id, reference_tokenizer.encode(text), True) for doc_id, text in CLEAN_ROWS
    ]
    assert_rows(encoded_df.select("doc_id", "token_ids", "is_lossless"), expected)


@pytest.mark.parametrize(
    "stage, kept",
    [
        (corpus_pipeline.drop_toxic, 3),
        (corpus_pipeline.drop_near_duplicates, 1),
        (corpus_pipeline.drop_benchmark_leaks, 3),
        (corpus_pipeline.encode, 3),
    ],
)
def test_downstream_stages_handle_null_rows(spark, tmp_path, stage, kept):
    corpus_dir = write_corpus(spark, tmp_path, [(None, None), (None, None), (1, "")])
    assert (
        len(
            stage(
                spark, datasets.read_documents(spark, corpus_dir), corpus_dir
            ).collect()
        )
        == kept
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert result_df.collect() == [] and "token_ids" in result_df.columns
