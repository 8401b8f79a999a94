"""Test the token length histogram against per-document reference counts."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from tokenizers import Tokenizer

from tests.llm.texts import EDGE_CASE_ROWS
from tests.support.building import create_df
from tests.support.comparing import assert_rows
from tierline.llm import lengths, queries
from tierline.llm.tokenizing import Vocabulary, count_tokens, vocabulary_path

INPUT_LENGTHS = [None, 0, 1, 7, 7, 7, 32_767, 32_768, 70_000, 2_000_000_000]
LENGTHS = [length or 0 for length in INPUT_LENGTHS]


@pytest.fixture(scope="module")
def histogram(spark):
    return lengths.length_histogram(
        create_df(spark, "n_tokens int", zip(INPUT_LENGTHS))
    )


def reference_token_counts(texts):
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.COUNTED_VOCABULARY))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_histogram_includes_cumulative_totals_for_longer_documents(histogram):
    expected = []
    for limit, count in Counter(LENGTHS).items():
        lengths_over_limit = [length for length in LENGTHS if length > limit]
        retained_tokens = sum(min(length, limit) for length in LENGTHS)
        cumulative_stats = (
            len(lengths_over_limit),
            sum(lengths_over_limit),
            retained_tokens,
            1 - len(lengths_over_limit) / len(LENGTHS),
        )
        expected.append(
            (limit, count, limit * count, *cumulative_stats, len(LENGTHS), sum(LENGTHS))
        )
    assert_rows(histogram, expected)
    assert_rows(
        lengths.summarize_lengths(histogram),
        [(len(LENGTHS), sum(LENGTHS), 0, max(LENGTHS))],
    )


def test_truncated_totals_support_arbitrary_context_limits(histogram):
    limits = [0, 6, 7, 8, 2048, 32_768, 10**10]
    expected = []
    for limit in limits:
        retained_tokens = sum(min(length, limit) for length in LENGTHS)
        num_truncated_docs = sum(length > limit for length in LENGTHS)
        expected.append(
            (limit, num_truncated_docs, retained_tokens, sum(LENGTHS) - retained_tokens)
        )
    assert_rows(lengths.truncated_totals(histogram, limits), expected)


def test_quantiles_are_exact_including_boundaries(histogram):
    probabilities = [0.0, 0.2, 0.3, 0.31, 0.6, 0.7, 0.999, 1.0]
    ranks = (max(math.ceil(Fraction(str(p)) * len(LENGTHS)), 1) for p in probabilities)
    expected = [(p, sorted(LENGTHS)[rank - 1]) for p, rank in zip(probabilities, ranks)]
    assert_rows(lengths.length_quantiles(histogram, probabilities), expected)
    with pytest.raises(ValueError, match="between 0 and 1"):
        lengths.length_quantiles(histogram, [50])


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    vocabulary = Vocabulary(vocabulary_path(queries.COUNTED_VOCABULARY), by_word=True)
    edge_case_histogram = lengths.length_histogram(count_tokens(odd_docs, vocabulary))
    empty_histogram = lengths.length_histogram(count_tokens(no_docs, vocabulary))
    expected = Counter(reference_token_counts(text for _, text in EDGE_CASE_ROWS))
    assert_rows(edge_case_histogram.select("n_tokens", "documents"), expected.items())
    assert_rows(lengths.summarize_lengths(empty_histogram), [(0, 0, None, None)])
    assert lengths.truncated_totals(empty_histogram, [8]).isEmpty()


def test_sample_data_matches_reference_tokenizer(spark, sample_dir, sample_docs):
    expected = Counter(
        reference_token_counts(row.text for row in sample_docs.collect())
    )
    result_df = queries.token_length_histogram(spark, sample_dir)
    assert_rows(result_df.select("n_tokens", "documents"), expected.items())
