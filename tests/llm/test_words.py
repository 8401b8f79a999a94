"""Tests for vectorized tokenization and chunking against plain Python references."""

import re
import unicodedata
from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.comparing import values
from tests.support.plans import physical_plan
from tierline.llm.batches import add_computed_columns, chunk_slices, to_python_strings
from tierline.llm.columns import text_or_empty
from tierline.llm.words import UNSPACED_SCRIPTS, TokenizedTexts, hash_char_ngrams

TEXTS = st.lists(
    st.text("abAßS é\u0301日1,\n", max_size=30) | st.text(max_size=8), min_size=1
)


def extract_category_runs(text, categories):
    grouped = groupby(
        text.casefold(), lambda char: unicodedata.category(char)[0] in categories
    )
    return ["".join(run) for in_category, run in grouped if in_category]


def assert_one_to_one(tokens, hashes):
    pairs = set(zip(tokens, hashes.tolist(), strict=True))
    assert len(pairs) == len(set(tokens)) == len(set(hashes.tolist()))


@settings(deadline=None)
@given(TEXTS)
def test_words_map_one_to_one_to_hashes(texts):
    unspaced_ranges = "".join(
        f"{chr(first)}-{chr(last)}" for first, last in UNSPACED_SCRIPTS
    )
    expected = [
        extract_category_runs(re.sub(f"([{unspaced_ranges}])", r" \1 ", text), "LMN")
        for text in texts
    ]
    tokenized = TokenizedTexts(texts)
    all_words = sum(expected, [])
    assert tokenized.counts.tolist() == list(map(len, expected))
    assert_one_to_one(all_words, tokenized.hashes())
    assert_one_to_one([word[:2] for word in all_words], tokenized.hashes(2))


@settings(deadline=None)
@given(TEXTS)
def test_ngrams_do_not_cross_text_boundaries(texts):
    padded = [
        " " + "".join(f"{run} " for run in extract_category_runs(text, "LM"))
        for text in texts
    ]
    for order, (hashes, row_indices) in zip((1, 4), hash_char_ngrams(texts, (1, 4))):
        positions = [
            (n, start)
            for n, text in enumerate(padded)
            for start in range(len(text) - order + 1)
        ]
        assert row_indices.tolist() == [n for n, _ in positions]
        assert_one_to_one(
            [padded[n][start : start + order] for n, start in positions], hashes
        )


def test_chunks_cover_every_row_once_with_bounded_size():
    texts = pa.array(["x" * size for size in (0, 900, 5, 5000, 0, 300, 300, 300, 300)])
    parts = [texts[chunk].to_pylist() for chunk in chunk_slices(texts, 1000)]
    assert sum(parts, []) == texts.to_pylist()
    assert all(sum(map(len, part[:-1])) < 1000 for part in parts)
    assert chunk_slices(texts[:0]) == []


def test_computed_column_is_evaluated_once_and_handles_invalid_utf8(spark):
    invalid_utf8_df = spark.range(2).select(
        F.unhex(F.lit("61ff62")).cast("string").alias("text")
    )

    def count_replacement_chars(texts):
        return [np.array([text.count("\ufffd") for text in to_python_strings(texts)])]

    counts_df = add_computed_columns(
        invalid_utf8_df, text_or_empty("text"), {"n": "bigint"}, count_replacement_chars
    ).filter("n > 0")
    assert values(counts_df.select("n"), "n") == [1, 1]
    assert physical_plan(counts_df).count(") ArrowEvalPython") == 1
