"""Test language identification on held-out texts. The languages generated here are synthetic."""

import random
import string
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_ROWS
from tests.support.building import create_df
from tests.support.comparing import assert_rows, values
from tierline.llm import language, queries

# Use more languages than fit in one byte of the Bloom filter.
ALPHABETS = {f"l{n}": string.ascii_lowercase for n in range(9)} | {
    "greek": "αβγδεζηθικλμ"
}
SCHEMA = "lang string, text string"


def generate_language_text(lang, num_words, seed, syllables=25):
    lang_rng = random.Random(lang)
    text_rng = random.Random(seed)
    syllable_pool = [
        "".join(lang_rng.choices(ALPHABETS[lang], k=3)) for _ in range(syllables)
    ]
    return " ".join(
        "".join(text_rng.choices(syllable_pool, k=2)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    mixed_language_rows = [
        (
            lang,
            f"{generate_language_text(lang, 2000, 0)} {generate_language_text('l0', 30, 1)}",
        )
        for lang in ALPHABETS
    ]
    extra_rows = [
        ("l3", generate_language_text("l3", 3000, 2)),
        (None, "ignored"),
        ("silent", None),
        ("mute", "1 2"),
    ]
    return language.fit(create_df(spark, SCHEMA, mixed_language_rows + extra_rows))


def test_identifies_held_out_texts_in_ten_languages(spark, model):
    assert set(model.languages) == set(ALPHABETS) and len(model.planes) == 2
    rows = [
        (lang, generate_language_text(lang, 6, seed).upper())
        for lang in ALPHABETS
        for seed in range(5, 25)
    ]
    rows.append(
        (
            "l2",
            f"{generate_language_text('l1', 500, 3)} {generate_language_text('l2', 20_000, 3)}",
        )
    )
    predictions = language.identify_language(
        create_df(spark, SCHEMA, rows), model
    ).toPandas()
    assert (
        predictions.lang.equals(predictions.lang_pred)
        and predictions.score.between(0.7, 1).all()
    )


def test_scores_correct_for_bloom_filter_false_positives(spark):
    rows = [
        ("l0", generate_language_text("l0", 3000, 0, syllables=400)),
        ("l1", generate_language_text("l1", 3000, 0)),
    ]
    saturated_model = language.fit(
        create_df(spark, SCHEMA, rows), orders=[4], slot_bits=14
    )
    assert (
        saturated_model.false_positive_rates[saturated_model.languages.index("l0")]
        > 0.3
    )
    unrelated_text = generate_language_text("greek", 5000, 0, syllables=400)
    assert saturated_model.shares([unrelated_text]).max() < 0.05


def test_handles_edge_case_rows(odd_docs, model):
    predictions = language.identify_language(odd_docs, model).collect()
    for row, (_, text) in zip(predictions, EDGE_CASE_ROWS, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert row.lang_pred in (model.languages if has_letter else ["und"])
        assert 0 <= row.score <= has_letter


def test_unmatched_text_falls_back_to_majority_language(spark, model):
    predictions = language.identify_language(
        create_df(spark, SCHEMA, [(None, "日本語")]), model
    )
    assert_rows(predictions.select("lang_pred", "score"), [("l3", 0.0)])


def test_handles_empty_model_and_empty_input(odd_docs, no_docs, model):
    empty_model = language.fit(odd_docs.withColumn("lang", F.lit(None)))
    assert set(
        values(language.identify_language(odd_docs, empty_model), "lang_pred")
    ) == {"und"}
    assert language.identify_language(no_docs, model).collect() == []


def test_accuracy_on_held_out_sample_documents(spark, sample_dir, sample_docs):
    predictions = (
        queries.languages(spark, sample_dir).join(sample_docs, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert (
        np.mean([row.lang == row.lang_pred for row in predictions if row.held_out])
        >= 0.98
    )
