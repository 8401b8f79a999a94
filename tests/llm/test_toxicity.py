"""Tests for ordinal regression on a known model and toxicity scoring on held-out documents."""

import random

import numpy as np
import pytest

from tests.llm.texts import EDGE_CASE_ROWS, create_documents_df, words
from tests.support.building import create_df
from tests.support.comparing import values
from tierline.llm import ordinal, queries, toxicity

# Synthetic insults for grades 1, 2 and 5.
INSULTS_BY_GRADE = {
    0: [],
    1: ["drumple", "snerk"],
    2: ["gorblag", "vrotch"],
    5: ["skraxx", "thugrot"],
}


def generate_graded_rows(doc_ids):
    for doc_id in doc_ids:
        grade = list(INSULTS_BY_GRADE)[doc_id % 4]
        rng = random.Random(doc_id)
        tokens = words(rng.randrange(40, 200), doc_id)
        for i in range(0, len(tokens), 20) if grade else ():
            tokens[i] = rng.choice(INSULTS_BY_GRADE[grade])
        yield doc_id, " ".join(tokens), grade


@pytest.fixture(scope="module")
def model(spark):
    train_df = create_df(
        spark, "doc_id bigint, text string, toxic int", generate_graded_rows(range(400))
    )
    return toxicity.fit(train_df, train_df)


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    dense = rng.random((20_000, 3)) * (rng.random((20_000, 3)) < 0.5)
    weights = [3.0, 0.0, 1.5]
    thresholds = [-0.5, 1.0, 2.5]
    ranks = np.searchsorted(thresholds, dense @ weights + rng.logistic(size=len(dense)))
    sparse = ordinal.SparseRows(*dense.nonzero(), dense[dense != 0], 3)
    fitted = ordinal.fit(sparse, ranks, l1=0, l2=0)
    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.12)


def test_distributed_fit_matches_local_fit(spark):
    rng = np.random.default_rng(0)
    dense = rng.random((300, 3)) * (rng.random((300, 3)) < 0.5)
    ranks = np.searchsorted(
        [0, 2], dense @ [3.0, 0.0, 1.5] + rng.logistic(size=len(dense))
    )
    rows = [
        (i, int(rank), np.flatnonzero(row).tolist(), row[row != 0].tolist())
        for i, (rank, row) in enumerate(zip(ranks, dense))
    ]
    train_df = create_df(
        spark, "order int, rank int, columns array<int>, values array<double>", rows
    )
    fitted = ordinal.fit_distributed(
        train_df, 3, 0.1, 0.1, iterations=20, task_cells=400
    )
    sparse = ordinal.SparseRows(*dense.nonzero(), dense[dense != 0], 3)
    expected = ordinal.fit(sparse, ranks, 0.1, 0.1, iterations=20)
    assert np.concatenate(fitted) == pytest.approx(np.concatenate(expected))


def test_fit_learns_rare_insults_from_all_labelled_documents(spark):
    # Each synthetic insult ("z" followed by a number) appears in only two documents.
    text_expr = (
        "if(id < 600, concat('z', id div 2, ' ', id), concat('calm ', id)) AS text"
    )
    df = spark.range(24_000).selectExpr(
        "id AS doc_id", text_expr, "int(id < 600) AS toxic"
    )
    scored = toxicity.score(df, toxicity.fit(df, df))
    assert sorted(values(scored.where("toxic"), "doc_id")) == list(range(600))


def test_model_predicts_four_grades_with_shared_weights(spark, model):
    assert (
        model.grades.tolist() == list(INSULTS_BY_GRADE)
        and (np.diff(model.thresholds) > 0).all()
    )
    held_out = create_df(
        spark,
        "doc_id bigint, text string, truth int",
        generate_graded_rows(range(400, 600)),
    )
    scored = toxicity.score(held_out, model).toPandas()
    assert (scored.grade == scored.truth).mean() >= 0.95
    assert (scored.expected_severity - scored.truth).abs().mean() < 0.2
    assert scored.toxic.equals(scored.truth > 0)


def test_score_uses_full_text_and_ignores_case_and_inflection(spark, model):
    benign_text = " ".join(words(5000, "calm"))
    texts = [
        benign_text,
        f"{benign_text} drumple",
        benign_text + " SKRAXX! thugrotten," * 200,
    ]
    scored = toxicity.score(create_documents_df(spark, enumerate(texts)), model)
    assert values(scored, "toxic") == [False, False, True]


def test_edge_case_rows_are_not_toxic(odd_docs, model):
    scored = toxicity.score(odd_docs, model).collect()
    assert [row.toxic for row in scored] == [False] * len(EDGE_CASE_ROWS)
    assert scored[0].expected_severity == min(row.expected_severity for row in scored)


def test_predicts_constant_with_fewer_than_two_grades(spark, odd_docs, no_docs):
    labels = create_df(
        spark, "doc_id bigint, toxic int", [(11, 3), (11, 1), (4, None), (None, 0)]
    )
    single_grade_scores = toxicity.score(odd_docs, toxicity.fit(odd_docs, labels))
    assert set(values(single_grade_scores, "expected_severity")) == {3}
    empty_model = toxicity.fit(no_docs, labels)
    assert set(values(toxicity.score(odd_docs, empty_model), "expected_severity")) == {
        0
    }
    assert toxicity.score(no_docs, empty_model).collect() == []


def test_predicts_mean_grade_without_informative_features(spark):
    df = create_df(
        spark, "doc_id bigint, text string, toxic int", [(1, "a", 0), (2, "", 1)]
    )
    scored = toxicity.score(df, toxicity.fit(df, df))
    assert values(scored, "expected_severity") == pytest.approx([0.5, 0.5], abs=1e-3)


def test_false_positive_rate_and_recall_on_held_out_sample(sample_docs, sample_labels):
    fitted = toxicity.fit(sample_docs, sample_labels.where("doc_id % 4 > 0"))
    held_out_labels = sample_labels.where("doc_id % 4 = 0").selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    scored = toxicity.score(
        sample_docs.join(held_out_labels, "doc_id"), fitted
    ).toPandas()
    assert scored.toxic[~scored.truth].mean() <= 0.02
    assert scored.toxic[scored.truth].mean() >= 0.7


def test_query_scores_every_document(spark, sample_dir, sample_docs):
    scored = queries.toxicity_scores(spark, sample_dir).toPandas()
    assert sorted(scored.doc_id) == sorted(
        values(sample_docs.select("doc_id"), "doc_id")
    )
    assert (
        scored.expected_severity.between(0, 1).all() and 0 < scored.toxic.mean() < 0.2
    )
