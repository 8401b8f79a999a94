"""Test the latent space against a dense SVD and contamination detection on injected synthetic items."""

import random
import re
from itertools import product
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_prose,
    words,
)
from tests.support.building import create_df
from tests.support.comparing import assert_rows, values
from tests.support.plans import physical_plan
from tierline.llm import decontamination, latent, queries
from tierline.llm.datasets import read_benchmark
from tierline.llm.words import TokenizedTexts

ITEMS = [words(15 + i % 45, f"item {i}") for i in range(120)]
QUESTION = words(40, "question")
ANSWER = "Forty-two Quarts"
ESSAY = words(600, "essay")
BENCHMARK = [
    *((i, " ".join(item), None) for i, item in enumerate(ITEMS)),
    (500, " ".join(QUESTION), ANSWER),
    (501, " ".join(ESSAY), None),
    (502, None, None),
    (503, "?!", "nothing"),
]
CLEAN_TEXTS = [generate_prose(300, f"clean {i}") for i in range(200)]


def embed_in_document(passage, seed):
    return " ".join([*words(seed % 37, seed), *passage, *words(50, -seed)])


def replace_random_words(passage, fraction, seed):
    positions = random.Random(seed).sample(
        range(len(passage)), int(fraction * len(passage))
    )
    return [
        words(1, (seed, i))[0] if i in positions else word
        for i, word in enumerate(passage)
    ]


@pytest.fixture(scope="module")
def items(spark):
    return create_df(spark, "item_id bigint, text string, answer string", BENCHMARK)


@pytest.fixture(scope="module")
def space(spark, items):
    return decontamination.fit(
        create_documents_df(spark, enumerate(CLEAN_TEXTS)), items
    )


@pytest.fixture
def leaked(spark, items, space):
    def get_matched_item_ids(texts, **options):
        docs = create_documents_df(spark, enumerate(texts))
        return values(
            decontamination.detect_contamination(docs, items, space, **options),
            "item_id",
        )

    return get_matched_item_ids


@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 5), max_size=30)
)
def test_lcs_length_matches_dynamic_programming(left, right):
    dp = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in product(range(len(left)), range(len(right))):
        diagonal = dp[i, j] + (left[i] == right[j])
        dp[i + 1, j + 1] = max(diagonal, dp[i, j + 1], dp[i + 1, j])
    assert decontamination.lcs_length(left, right) == dp[-1, -1]


def test_idf_and_singular_values_match_dense_reference(spark):
    texts = [*CLEAN_TEXTS[:6], "", "short"]
    terms = latent.Passages(TokenizedTexts(texts), 8).terms()
    counts = np.array([np.bincount(row, minlength=latent.NUM_TERMS) for row in terms])[
        :, 1:
    ]
    docs = create_documents_df(spark, enumerate(texts)).repartition(3)
    idf = latent.compute_idf(docs, 8)
    assert np.allclose(
        idf[1:], 1 + np.log((1 + len(counts)) / (1 + (counts > 0).sum(0)))
    )

    matrix = (counts * idf[1:])[:, counts.any(0)]
    expected = np.linalg.svdvals(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
    fitted_space = latent.fit(
        docs.withColumn("weight", F.lit(1)), idf, 8, 60, power_iterations=3
    )
    assert fitted_space.singular_values[:10] == pytest.approx(expected[:10], rel=0.02)


def test_fit_includes_documents_with_null_or_duplicate_ids(spark):
    texts = [f"topic{i % 90} theme{i % 7}" for i in range(1500)]
    rows = [(i // 2 if i % 9 else None, text) for i, text in enumerate(texts)]
    item = "topic1 theme2 topic3"
    benchmark = create_df(spark, "item_id bigint, text string", [(1, item)])
    fitted_space = decontamination.fit(create_documents_df(spark, rows), benchmark)

    terms = latent.Passages(TokenizedTexts([*texts, item]), fitted_space.stride).terms()
    unique_terms = np.unique(terms)
    matrix = (terms[:, :, None] == unique_terms).sum(1) * fitted_space.idf[unique_terms]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix[:-1] *= (len(item) / sum(map(len, texts))) ** 0.5
    assert fitted_space.singular_values[:90] == pytest.approx(
        np.linalg.svdvals(matrix)[:90], rel=1e-3
    )


def test_fit_does_not_truncate_long_texts_or_cap_term_counts(spark):
    sampled_words = random.Random(0).choices([f"word{i}" for i in range(30)], k=150_000)
    texts = [
        "word1",
        " ".join(sampled_words),
        "",
        "word2 " * 20_000,
        *sampled_words[:3000],
    ]
    docs = (
        create_documents_df(spark, enumerate(texts))
        .coalesce(1)
        .withColumn("weight", F.lit(1))
    )
    idf = latent.compute_idf(docs, 8)

    terms = latent.Passages(TokenizedTexts(texts), 8).terms()
    unique_terms = np.unique(terms)[1:]
    matrix = (terms[:, :, None] == unique_terms).sum(1) * idf[unique_terms]
    expected = np.linalg.svdvals(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
    assert latent.fit(docs, idf, 8, len(unique_terms)).singular_values == pytest.approx(
        expected, rel=1e-3
    )


def test_add_to_terms_accumulates_passage_vectors_in_batches():
    passages = latent.Passages(
        TokenizedTexts([*[LONG_TEXT] * 5, "", "one", "same " * 9000, *CLEAN_TEXTS]), 8
    )
    vectors = (
        np.random.default_rng(0).integers(-9, 10, (latent.NUM_TERMS, 3)).astype(float)
    )
    terms = passages.terms()
    actual = np.zeros_like(vectors)
    expected = np.zeros_like(vectors)
    np.add.at(expected, terms, vectors[terms].sum(1, keepdims=True))
    with patch.object(latent, "_scatter", wraps=latent._scatter) as scatter_spy:
        passages.add_to_terms(passages.sums(vectors), actual)
    assert np.array_equal(actual, expected)
    assert scatter_spy.call_count == 2


def test_detects_copies_at_any_offset_without_false_positives(leaked):
    reformatted_texts = [
        embed_in_document(item, seed).upper().replace(" ", "! ")
        for seed, item in enumerate(ITEMS)
    ]
    assert leaked(reformatted_texts + CLEAN_TEXTS) == [
        *range(len(ITEMS)),
        *[None] * len(CLEAN_TEXTS),
    ]


def test_recall_against_brute_force_search(items, space):
    index = decontamination.ItemIndex(
        items.fillna("").toArrow(), space, decontamination.MatchCriteria()
    )
    perturbed_items = [
        replace_random_words(item, seed % 4 * 0.12, seed)
        for seed, item in enumerate(ITEMS)
    ]
    texts = [embed_in_document(item, seed) for seed, item in enumerate(perturbed_items)]

    def is_contaminated(text):
        word_hashes = TokenizedTexts([text]).hashes()
        candidates = product(
            range(0, len(word_hashes), space.stride), range(len(ITEMS))
        )
        return any(
            index.check(word_hashes, offset, item_idx, 0, space.stride)
            for offset, item_idx in candidates
        )

    expected = np.array([is_contaminated(text) for text in texts])
    actual = np.array([match.contaminated for match in index.search(texts, space)])
    assert expected.sum() > 90 and actual[expected].mean() >= 0.95


def test_detects_items_with_quarter_of_words_replaced(leaked):
    matched_ids = leaked(
        embed_in_document(replace_random_words(item, 0.25, seed), seed)
        for seed, item in enumerate(ITEMS)
    )
    assert np.mean([item_id == i for i, item_id in enumerate(matched_ids)]) >= 0.95


def test_detects_items_with_half_of_words_replaced_when_answer_matches(leaked):
    perturbed_items = [
        [*replace_random_words(item[:-4], 0.5, seed), *item[-4:]]
        for seed, item in enumerate(ITEMS)
    ]
    assert leaked(
        embed_in_document(item, seed) for seed, item in enumerate(perturbed_items)
    ) == [*range(len(ITEMS))]


def test_detection_is_independent_of_fit_sample(spark, items):
    perturbed_items = [
        [*replace_random_words(item[:-4], 0.5, seed), *item[-4:]]
        for seed, item in enumerate(ITEMS)
    ]
    docs = create_documents_df(
        spark,
        enumerate(
            embed_in_document(item, seed) for seed, item in enumerate(perturbed_items)
        ),
    )
    fitted_space = decontamination.fit(docs, items, fit_documents=1)
    result_df = decontamination.detect_contamination(docs, items, fitted_space)
    assert values(result_df, "item_id") == [*range(len(ITEMS))]


def test_detects_short_items_in_longer_texts(spark):
    short_items = [[*words(i % 7, f"short {i}"), f"mark{i}"] for i in range(40)]
    rows = [(i, " ".join(item)) for i, item in enumerate(short_items + ITEMS)]
    benchmark = create_df(spark, "item_id bigint, text string", rows)
    texts = [
        embed_in_document(item, seed) for seed, item in enumerate(short_items)
    ] + CLEAN_TEXTS
    docs = create_documents_df(spark, enumerate(texts))
    result_df = decontamination.detect_contamination(
        docs, benchmark, decontamination.fit(docs, benchmark)
    )
    assert values(result_df, "item_id") == [
        *range(len(short_items)),
        *[None] * len(CLEAN_TEXTS),
    ]


@pytest.mark.parametrize(
    "options", [{}, {"excerpt_words": 21, "min_words": 3, "closing_words": 2}]
)
def test_search_matches_all_pairs_passage_comparison(space, options):
    questions = [
        words(size, f"size {size}")
        for size in (2, 5, 8, 9, 14, 17, 30, 47, 64, 65, 90, 131)
    ]
    answers = [words((0, 1, 6)[i % 3], f"answer {i}") for i in range(len(questions))]
    columns = {"text": map(" ".join, questions), "answer": map(" ".join, answers)}
    table = pa.table(
        {"item_id": range(len(questions)), **{k: list(v) for k, v in columns.items()}}
    )

    def generate_text_with_item(seed):
        rng = random.Random(seed)
        item_idx = seed % len(questions)
        item = replace_random_words(questions[item_idx], rng.random() * 0.6, seed)[
            rng.choice([0, 0, 9]) :
        ]
        gap, prefix, suffix = (
            words(rng.choice([0, 3, 61]), (seed, salt)) for salt in "abc"
        )
        return " ".join(
            [*prefix, *item[: rng.choice([18, 200])], *gap, *answers[item_idx], *suffix]
        )

    def search(min_cosine):
        criteria = decontamination.MatchCriteria(min_cosine, **options)
        return decontamination.ItemIndex(table, space, criteria).search(texts, space)

    texts = [generate_text_with_item(seed) for seed in range(300)]
    all_pairs_matches = search(min_cosine=-2)
    assert 100 < sum(match.contaminated for match in all_pairs_matches) < 290
    assert search(min_cosine=0.6) == search(min_cosine=2) == all_pairs_matches


def test_search_prunes_pairs_with_low_word_overlap(items, space):
    criteria = decontamination.MatchCriteria(min_cosine=-2)
    index = decontamination.ItemIndex(items.fillna("").toArrow(), space, criteria)
    texts = [*CLEAN_TEXTS[:3], embed_in_document(ITEMS[7], 7)]
    questions = [text or "" for _, text, _ in BENCHMARK]
    num_pairs = np.prod(
        [
            len(latent.Passages(TokenizedTexts(side), 8).text)
            for side in (texts, questions)
        ]
    )
    with patch.object(index, "check", wraps=index.check) as check_spy:
        assert [match.item_id for match in index.search(texts, space)] == [
            None,
            None,
            None,
            7,
        ]
    assert check_spy.call_count < num_pairs / 3


@pytest.mark.parametrize(
    "options", [{}, {"excerpt_words": 21, "run_words": 5}, {"run_words": 99}]
)
def test_candidates_include_all_matching_pairs(space, options):
    sizes = 1, 3, 8, 14, 30, 64, 65, 131
    questions = [[f"item{size}word{i}" for i in range(size)] for size in sizes]
    columns = {
        "item_id": sizes,
        "text": list(map(" ".join, questions)),
        "answer": [""] * len(sizes),
    }
    index = decontamination.ItemIndex(
        pa.table(columns), space, decontamination.MatchCriteria(**options)
    )
    excerpts = []
    for seed, (item, fraction) in enumerate(product(questions, (0, 0.3, 0.58))):
        excerpts += [
            [*replace_random_words(item[:-4], fraction, seed), *item[-4:]],
            item[seed : seed + 13],
        ]
    texts = [
        *map(" ".join, excerpts),
        *(embed_in_document(excerpt, seed) for seed, excerpt in enumerate(excerpts)),
    ]

    doc_passages, item_passages = (
        latent.Passages(TokenizedTexts(side), 8) for side in (texts, columns["text"])
    )
    hashes = [TokenizedTexts([text]).hashes() for text in texts]
    matching_pairs = {
        (doc_idx, doc_offset, item_idx, item_offset)
        for doc_idx, doc_offset in zip(
            doc_passages.text.tolist(), doc_passages.start.tolist()
        )
        for item_idx, item_offset in zip(
            item_passages.text.tolist(), item_passages.start.tolist()
        )
        if index.check(hashes[doc_idx], doc_offset, item_idx, item_offset, 8)
    }
    assert len(matching_pairs) > 500
    assert matching_pairs <= {
        pair[:4] for pair in index.candidates(doc_passages, space)
    }


def test_partial_match_requires_answer(leaked):
    partial_match = [*QUESTION[:11], "aside", *QUESTION[11:22], *words(18, "other end")]
    assert leaked(
        [
            embed_in_document(partial_match, 3),
            embed_in_document([*partial_match, "forty two quarts"], 3),
        ]
    ) == [None, 500]


def test_detects_long_ngram_match_regardless_of_overlap_ratio(leaked):
    excerpts = [
        [*QUESTION[:22], *words(18, "other end")],
        QUESTION[5:18],
        QUESTION[5:17],
    ]
    assert leaked(embed_in_document(excerpt, 3) for excerpt in excerpts) == [
        500,
        500,
        None,
    ]
    ngrams = [ESSAY[start : start + 13] for start in (*range(0, 587, 9), 587)]
    texts = [
        *map(" ".join, ngrams),
        *(embed_in_document(ngram, seed) for seed, ngram in enumerate(ngrams)),
    ]
    assert leaked([*texts, embed_in_document(ngrams[9][::-1], 3)]) == [
        *[501] * len(texts),
        None,
    ]


def test_detects_long_item_excerpt_and_item_at_end_of_long_text(leaked):
    assert leaked(
        [embed_in_document(ESSAY[300:380], 5), " ".join([LONG_TEXT, *ITEMS[0]])]
    ) == [501, 0]


def test_detects_items_in_cjk_text_without_spaces(spark):
    def generate_cjk_text(num_chars, seed):
        return "".join(
            map(chr, random.Random(seed).choices(range(0x4E00, 0x5600), k=num_chars))
        )

    item = generate_cjk_text(48, "item")
    texts = [generate_cjk_text(300, seed) for seed in range(20)]
    texts[0] = texts[0][:101] + item + texts[0][101:]
    texts[1] += item[:20] + generate_cjk_text(5, "changed") + item[24:]
    docs = create_documents_df(spark, enumerate(texts))
    benchmark = create_df(spark, "item_id bigint, text string", [(7, item)])
    result_df = decontamination.detect_contamination(
        docs, benchmark, decontamination.fit(docs, benchmark)
    )
    assert values(result_df, "item_id") == [7, 7, *[None] * 18]


def test_splitting_benchmark_into_blocks_preserves_results(leaked):
    texts = [
        embed_in_document(item, seed) for seed, item in enumerate(ITEMS[:20])
    ] + CLEAN_TEXTS[:5]
    assert leaked(texts, block_bytes=10_000) == [*range(20), *[None] * 5]


def test_handles_edge_case_rows_duplicate_items_and_null_item_ids(spark, odd_docs):
    rows = [
        (7, EDGE_CASE_ROWS[11][1]),
        (8, EDGE_CASE_ROWS[11][1]),
        (8, EDGE_CASE_ROWS[11][1]),
        (None, "two words"),
    ]
    benchmark = create_df(spark, "item_id bigint, text string", rows)
    fitted_space = decontamination.fit(odd_docs, benchmark)
    result_df = decontamination.detect_contamination(odd_docs, benchmark, fitted_space)
    item_id_by_text = {EDGE_CASE_ROWS[11][1]: 8, "Two  Words": -1}
    expected = [
        (doc_id, text in item_id_by_text, item_id_by_text.get(text))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(result_df.select("doc_id", "contaminated", "item_id"), expected)


def test_handles_empty_corpus_and_empty_benchmark(odd_docs, no_docs, items):
    empty_space = decontamination.fit(no_docs, items.limit(0))
    assert (
        decontamination.detect_contamination(no_docs, items, empty_space).collect()
        == []
    )
    result_df = decontamination.detect_contamination(
        odd_docs, items.limit(0), empty_space
    )
    assert set(values(result_df, "contaminated")) == {False}


def test_sample_data_matches_substring_search(spark, sample_dir, sample_docs):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.casefold()))

    item_texts = [
        normalize(text) for text in values(read_benchmark(spark, sample_dir), "text")
    ]
    texts = {row.doc_id: normalize(row.text) for row in sample_docs.collect()}
    expected = [
        (doc_id, any(item in text for item in item_texts))
        for doc_id, text in texts.items()
    ]
    result_df = queries.benchmark_leaks(spark, sample_dir)
    assert_rows(result_df.select("doc_id", "contaminated"), expected)
    assert "Exchange" not in physical_plan(result_df)
