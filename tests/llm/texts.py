"""Synthetic test documents, including deliberately unusual edge cases."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession

from tests.support.building import create_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ya ze".split()
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))


def words(count: int, seed: object) -> list[str]:
    """Sample synthetic words from a Zipf distribution to mimic natural language."""
    return random.Random(str(seed)).choices(
        VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=count
    )


def generate_prose(count: int, seed: object) -> str:
    """Generate ``count`` words of synthetic text, split into sentences and lines."""
    tokens = words(count, seed)
    sentences = [
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, count, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return create_df(spark, "doc_id bigint, text string", rows)


LONG_TEXT = generate_prose(30_000, "long")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "Two  Words",
    "a\x00b \x1c\x85\u00a0c\u2028d\u3000 e",
    "ÄÖÜ ß İ ǅ 日本語 😀 e\u0301 ▁marked <s> <|endoftext|>",
    "line\r\nline\r\n\nline\n \n \nline",
    "12345 67, 8.9 #*$%&|<>",
    "x" * 5000,
    "same " * 40,
    generate_prose(60, "plain"),
    LONG_TEXT,
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (11, EDGE_CASE_TEXTS[11]),
    (11, generate_prose(40, "same id")),
    (None, generate_prose(30, "no id")),
    (-(2**63), EDGE_CASE_TEXTS[11]),
    (2**63 - 1, generate_prose(25, "last id")),
]
