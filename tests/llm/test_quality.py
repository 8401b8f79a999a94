"""Test text statistics against Python and SQL references, and learned rules on held-out rows."""

import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
from pyspark.sql import functions as F

from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, create_documents_df, words
from tests.support.building import create_df
from tests.support.comparing import assert_matches_sql, assert_rows, values
from tests.support.plans import physical_plan
from tierline.llm import example_table, quality, queries, sql
from tierline.llm.decision_list import Condition, DecisionList, Rule, learn_rules

REPORTED_COLUMNS = ["doc_id", *quality.REPORTED_COUNTS, "base_failed"]


def counted(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    num_symbols, is_repetitive = sum(
        map(text.count, "#*$%&|<>")
    ), 100 * num_repeated_words > 30 * len(tokens)
    counts = (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
    )
    return *counts, len(tokens) < 20 or is_repetitive


def test_counts_match_reference_for_edge_case_and_repetitive_texts(spark, odd_docs):
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices(["a ", "b ", "a\n"], k=n))) for n in range(150)]
    # Both thresholds are inclusive: exactly 30% repeated words and exactly 20 words pass.
    repeated_phrase = " ".join(f"w{n}" for n in range(15))
    filler = [f"x{n}" for n in range(70)]
    rows += [
        (200 + offset, " ".join([repeated_phrase, *filler[offset:], repeated_phrase]))
        for offset in (0, 1)
    ]
    rows += [(300 + size, " ".join(filler[:size])) for size in (19, 20)]
    docs = odd_docs.unionByName(
        create_documents_df(spark, rows), allowMissingColumns=True
    )
    expected = [
        (doc_id, *counted(text or "")) for doc_id, text in EDGE_CASE_ROWS + rows
    ]
    result_df = quality.evaluate_quality(docs, DecisionList()).select(
        *REPORTED_COLUMNS, "kept"
    )
    assert_rows(result_df, [(*row, not row[-1]) for row in expected])
    assert [row[-1] for row in expected[-4:]] == [False, True, True, False]


def test_first_matching_rule_sets_rejection_reason(spark):
    uppercase_rule = Rule((Condition("upper_case_share", True, 0.5),), 9, 0)
    symbol_conditions = Condition("symbols_per_word", True, 0.5), Condition(
        "digit_share", False, 0.1
    )
    base_words = words(30, 1)
    texts = [
        " ".join(base_words),
        "# ".join(base_words).upper(),
        "# ".join(base_words),
        "#123 ".join(base_words),
    ]
    rules = DecisionList((uppercase_rule, Rule(symbol_conditions, 5, 1)))
    result_df = quality.evaluate_quality(
        create_documents_df(spark, enumerate(texts)), rules
    )
    symbol_reason = "symbols_per_word > 0.5 AND digit_share <= 0.1"
    reasons = [None, "upper_case_share > 0.5", symbol_reason, None]
    expected = [(n, reason is None, reason) for n, reason in enumerate(reasons)]
    assert_rows(result_df.select("doc_id", "kept", "rejected_by"), expected)


def test_sequential_covering_recovers_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    train, test = (dict(zip("abcd", rng.random((4, 4000)))) for _ in range(2))

    def compute_true_labels(features):
        return (features["a"] > 0.9) | ((features["b"] > 0.6) & (features["c"] <= 0.3))

    learned_rules = learn_rules(
        train, compute_true_labels(train) ^ (rng.random(4000) < 0.03)
    ).rules
    rule_masks = [
        np.all([c.holds(test) for c in rule.conditions], axis=0)
        for rule in learned_rules
    ]
    assert (np.any(rule_masks, axis=0) == compute_true_labels(test)).mean() > 0.99
    assert sorted(len(rule.conditions) for rule in learned_rules[:2]) == [1, 2]


def test_learns_no_rules_from_uninformative_data():
    for feature_values, labels in (
        ([], []),
        ([1, 2], [True, True]),
        ([1] * 9, [True, False, False] * 3),
    ):
        assert learn_rules({"a": feature_values}, labels) == DecisionList()


def test_rule_counts_include_all_labeled_documents(spark):
    text_expr = "concat(repeat('ab ', 20 + id % 30), repeat(if(id % 7 = 0, '#', 'x'), 9 + id div 30))"
    labeled_df = spark.range(21_000).selectExpr(
        "id AS doc_id", f"{text_expr} AS text", "id % 7 AS quality"
    )
    assert [
        (rule.right, rule.wrong) for rule in quality.fit(labeled_df, labeled_df).rules
    ] == [(3000, 0)]


def test_distributed_training_matches_local_training(spark, monkeypatch):
    monkeypatch.setattr(example_table, "_RANGES_PER_PASS", 256)
    rng = np.random.default_rng(0)
    a = 1 + 1e-9 * rng.random(900)
    b = rng.random(900).round(1)
    c = np.zeros(900)
    labels = ((a > 1 + 5e-10) & (b <= 0.4)) ^ (rng.random(900) < 0.05)
    columns = range(900), labels.tolist(), a.tolist(), b.tolist(), c.tolist()
    schema = "order bigint, positive boolean, a double, b double, c double"
    examples_df = create_df(spark, schema, zip(*columns)).withColumn(
        "statistics", F.struct(*"abc")
    )
    params = replace(quality.RULE_PARAMS, margin=0.1, max_rules=2, max_conditions=2)
    expected = learn_rules({"a": a, "b": b, "c": c}, labels, params)
    assert (
        expected.rules
        and example_table.learn(examples_df, params, local_rows=0) == expected
    )


def test_fit_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    labels = create_df(
        spark, "doc_id bigint, quality int", [(0, 0), (11, 1), (11, None), (None, 0)]
    )
    assert (
        quality.fit(odd_docs, labels) == quality.fit(no_docs, labels) == DecisionList()
    )
    assert quality.evaluate_quality(no_docs, DecisionList()).collect() == []


def test_rules_generalize_to_held_out_and_long_documents(
    spark, sample_docs, sample_labels
):
    rules = quality.fit(sample_docs, sample_labels.where("doc_id % 3 > 0"))
    held_out_df = sample_docs.join(sample_labels.where("doc_id % 3 = 0"), "doc_id")
    predictions = (
        quality.evaluate_quality(held_out_df, rules).where("n_words >= 20").collect()
    )
    assert np.mean([row.kept == bool(row.quality) for row in predictions]) >= 0.98
    assert values(
        quality.evaluate_quality(create_documents_df(spark, [(1, LONG_TEXT)]), rules),
        "kept",
    ) == [True]


def test_sample_data_matches_sql_without_python_udfs_or_shuffle(spark, sample_dir):
    result_df = queries.quality_verdicts(spark, sample_dir)
    assert_matches_sql(
        result_df.select(*REPORTED_COLUMNS), sample_dir, sql.QUALITY_COUNTS
    )
    plan = physical_plan(result_df.where(F.col("kept")))
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert plan.count("split(") == 1
