"""Queries that run each operator with production settings on a directory of Parquet datasets.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages``. Vocabulary files
are loaded from TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm import (
    decontamination,
    language,
    lengths,
    main_text,
    pieces,
    quality,
    simhash,
    token_files,
    toxicity,
    urls,
)
from tierline.llm.datasets import (
    read_benchmark,
    read_documents,
    read_labels,
    read_pages,
)
from tierline.llm.piece_model import PieceModel
from tierline.llm.tokenizing import Vocabulary, count_tokens, vocabulary_path
from tierline.sources.scratch import new_scratch_folder

STORED_VOCABULARY = "word_bpe_49k.json"
COUNTED_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2

URL_RULES = (
    urls.Rule(urls.ALLOW, "com", "/"),
    urls.Rule(urls.BLOCK, "example.com", "/en/"),
    urls.Rule(urls.ALLOW, "www.example.com", "/en/"),
    urls.Rule(urls.BLOCK, "net", "/es/"),
    urls.Rule(urls.BLOCK, "net", "/fr/"),
)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to ORC token files and return their token offsets and checksums."""
    path = new_scratch_folder(spark)
    vocabulary = Vocabulary(vocabulary_path(STORED_VOCABULARY), True)
    token_files.write_tokens(
        read_documents(spark, data_dir), path, vocabulary, EOS_TOKEN_ID
    )
    return token_files.add_checksums(token_files.read_tokens(spark, path)).drop(
        "token_ids"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision list on the quality labels and apply it to every document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return quality.evaluate_quality(
        docs, quality.fit(docs, read_labels(spark, data_dir))
    ).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a severity model on the toxicity labels and score every document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return toxicity.score(docs, toxicity.fit(docs, read_labels(spark, data_dir))).drop(
        "text"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to URL keywords."""
    classified = urls.classify_urls(read_pages(spark, data_dir), rules=URL_RULES)
    keyword_cols = "vocabulary_verdict", "strict_hits", "soft_hits", "soft_score"
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", *keyword_cols
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length and report retention with each length as a context limit."""
    vocabulary = Vocabulary(vocabulary_path(COUNTED_VOCABULARY), by_word=True)
    return lengths.length_histogram(
        count_tokens(read_documents(spark, data_dir), vocabulary)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    groups = simhash.find_groups(read_documents(spark, data_dir))
    return groups.select("doc_id", fingerprint, "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and identify the matching item."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    benchmark = read_benchmark(spark, data_dir)
    model = decontamination.fit(docs, benchmark)
    return decontamination.detect_contamination(docs, benchmark, model).drop("text")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with SentencePiece, and return digests of both results."""
    model = PieceModel.read(vocabulary_path(PIECE_MODEL))
    ids_csv = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return pieces.round_trip(read_documents(spark, data_dir), model).select(
        "doc_id",
        "n_tokens",
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language classifier on two thirds of the documents and apply it to all documents."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    model = language.fit(docs.filter(~F.col("held_out")))
    return language.identify_language(
        docs.select("doc_id", "held_out", "text"), model
    ).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return main_text.extract(read_pages(spark, data_dir)).drop("html")
