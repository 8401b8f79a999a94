"""Convert raw documents to training token IDs: filter, deduplicate, decontaminate and tokenize.

Each stage reads the previous stage's output and fits any model it needs on those documents and
the ``labels`` and ``benchmark`` datasets in the same directory. Columns outside the document
schema are dropped first, regardless of name. Nulls in columns other than ``text`` do not affect
filtering, long texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline import build_session
from tierline.llm import decontamination, pieces, quality, simhash, toxicity
from tierline.llm.datasets import (
    DOCUMENT_COLUMNS,
    read_benchmark,
    read_documents,
    read_labels,
)
from tierline.llm.piece_model import PieceModel
from tierline.llm.queries import PIECE_MODEL
from tierline.llm.tokenizing import vocabulary_path
from tierline.sources.scratch import materialize


def keep_well_formed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Keeps duplicates."""
    docs = _select_document_columns(docs)
    rules = quality.fit(docs, read_labels(spark, sf_dir))
    return _select_document_columns(
        quality.evaluate_quality(docs, rules).filter("kept")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose expected toxicity severity is too high. Keeps null texts and duplicates."""
    docs = _select_document_columns(docs)
    model = toxicity.fit(docs, read_labels(spark, sf_dir))
    return _select_document_columns(toxicity.score(docs, model).filter(~F.col("toxic")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Texts that are null or have no words form one cluster."""
    return simhash.deduplicate(
        _select_document_columns(docs), simhash.SHINGLE_WORDS, simhash.MAX_DISTANCE
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item. Keeps null texts and uncontaminated duplicates."""
    docs = _select_document_columns(docs)
    benchmark = read_benchmark(spark, sf_dir)
    flagged_df = decontamination.detect_contamination(
        docs, benchmark, decontamination.fit(docs, benchmark)
    )
    return _select_document_columns(flagged_df.filter(~F.col("contaminated")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. A null text produces no tokens.

    ``is_lossless`` indicates whether decoding the IDs reproduces the original text exactly.
    """
    encoded_df = pieces.round_trip(
        _select_document_columns(docs), PieceModel.read(vocabulary_path(PIECE_MODEL))
    )
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded_df.withColumn("is_lossless", is_lossless).drop("text", "decoded")


STAGES = [
    ("quality_rules", keep_well_formed),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select(*DOCUMENT_COLUMNS)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--corpus", required=True, help="folder of the Parquet datasets"
    )
    parser.add_argument(
        "--out", required=True, help="new folder for the encoded documents"
    )
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.corpus).write.parquet(options.out)
