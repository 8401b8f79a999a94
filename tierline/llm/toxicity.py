"""Toxicity scoring as expected severity, using ordinal regression on hashed words and stems.

Each feature value is the square root of its relative term frequency, so an isolated word in a
long text has little effect and pervasive insults score the same at any length. Feature selection
runs in Spark over all labelled texts, and the model is fitted only on discriminative features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm import ordinal
from tierline.llm.batches import add_computed_columns, to_python_strings
from tierline.llm.columns import text_or_empty
from tierline.llm.labelled import labelled_texts
from tierline.llm.words import TokenizedTexts, mix64, offsets, group_indices
from tierline.operators.ordering import top_rows_per_group
from tierline.sources.scratch import materialize

# Prefixes of these lengths are added alongside each word as stems, to cover its inflections.
STEM_LENGTHS = (5, 7)
MAX_FEATURES = 2000
# To be selected, a feature's mean above some grade must exceed its mean elsewhere by this factor.
MIN_ODDS = 3.0

_FEATURE_BITS = 40
_FILTER_BUCKETS = 2**18


@dataclass(frozen=True, eq=False)
class SeverityModel:
    """Sorted feature hashes, their weights, and the thresholds between adjacent ``grades``."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_features: int = MAX_FEATURES,
    l1: float = 0.002,
    l2: float = 0.0002,
) -> SeverityModel:
    """Fit a model on all documents with an integer severity grade in ``label_col``.

    The observed grades define the scale, and the lowest is non-toxic. Most near-duplicates count
    as one example. With a single grade the model always predicts it; with no labels it predicts 0.
    """
    examples = _deduplicate_examples(labelled_texts(docs, labels, F.col(label_col)))
    grade_counts = dict(examples.groupBy("label").count().collect())
    grades = np.array(sorted(grade_counts) or [0])
    if len(grades) == 1:
        return SeverityModel(np.zeros(0, np.int64), np.zeros(0), np.zeros(0), grades)
    features = _select_features(examples, grade_counts, max_features)

    def vectorize(texts: pa.Array) -> list[pa.Array]:
        rows, feature_hashes, values = _feature_values(
            TokenizedTexts(to_python_strings(texts)), features
        )
        return _to_list_arrays(
            len(texts), rows, np.searchsorted(features, feature_hashes), values
        )

    output_schema = {"columns": "array<bigint>", "values": "array<double>"}
    rank = F.array_position(F.lit(grades.tolist()), F.col("label")) - 1
    train_df = add_computed_columns(examples, F.col("text"), output_schema, vectorize)
    train_df = train_df.select(
        *output_schema, rank.alias("rank"), F.col("family").alias("order")
    )
    weights, thresholds = ordinal.fit_distributed(train_df, len(features), l1, l2)
    return SeverityModel(
        features[weights > 0], weights[weights > 0], thresholds, grades
    )


def score(
    docs: DataFrame, model: SeverityModel, max_severity: float = 0.5
) -> DataFrame:
    """Score the full ``text``, adding ``expected_severity``, the median ``grade`` and ``toxic``.

    ``toxic`` is true if the expected severity is strictly greater than ``max_severity``. Null or
    empty text has no features, so it gets the model's minimum severity.

    Duplicate rows get identical results, and empty input gives empty output. Other columns,
    including nulls, pass through unchanged unless an output column has the same name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        local_model = broadcast_model.value
        rows, feature_hashes, values = _feature_values(
            TokenizedTexts(to_python_strings(texts)), local_model.features
        )
        weights = local_model.weights[
            np.searchsorted(local_model.features, feature_hashes)
        ]
        scores = np.bincount(rows, values * weights, len(texts))
        exceedance_probs = ordinal.exceedance_probabilities(
            scores, local_model.thresholds
        )
        expected = local_model.grades[0] + exceedance_probs @ np.diff(
            local_model.grades
        )
        return [
            expected,
            local_model.grades[(exceedance_probs > 0.5).sum(1)],
            expected > max_severity,
        ]

    output_schema = {"expected_severity": "double", "grade": "int", "toxic": "boolean"}
    return add_computed_columns(docs, text_or_empty("text"), output_schema, score_batch)


def _feature_values(
    words: TokenizedTexts, selected_features: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return row indices, feature hashes and values, optionally only for ``selected_features``."""
    word_rows = group_indices(words.counts)
    rows, hashes = [word_rows], [words.hashes()]
    for length in STEM_LENGTHS:
        is_longer = words.lengths > length
        rows.append(word_rows[is_longer])
        hashes.append(~words.hashes(length)[is_longer])
    rows = np.concatenate(rows)
    feature_hashes = (np.concatenate(hashes) >> (64 - _FEATURE_BITS)).view(np.int64)
    if selected_features is not None:
        # A small lookup table filters out nearly all other features before the exact check.
        bucket_mask = np.zeros(_FILTER_BUCKETS, bool)
        bucket_mask[selected_features % _FILTER_BUCKETS] = True
        matches = np.flatnonzero(bucket_mask[feature_hashes & (_FILTER_BUCKETS - 1)])
        matches = matches[np.isin(feature_hashes[matches], selected_features)]
        rows = rows[matches]
        feature_hashes = feature_hashes[matches]
    packed_keys, counts = np.unique(
        rows << _FEATURE_BITS | feature_hashes, return_counts=True
    )
    rows, feature_hashes = np.divmod(packed_keys, 2**_FEATURE_BITS)
    return rows, feature_hashes, np.sqrt(counts / words.counts[rows])


def _to_list_arrays(
    num_rows: int, rows: np.ndarray, *columns: np.ndarray
) -> list[pa.Array]:
    bounds = offsets(np.bincount(rows, minlength=num_rows))
    return [pa.ListArray.from_arrays(bounds, values) for values in columns]


def _deduplicate_examples(labelled: DataFrame) -> DataFrame:
    """Keep one text per grade and ``family``, the MinHash of the text's word trigrams."""

    def compute_min_hashes(texts: pa.Array) -> list[np.ndarray]:
        words = TokenizedTexts(to_python_strings(texts))
        hashes = words.hashes()
        rows = group_indices(words.counts)
        ngram_hashes = hashes.copy()
        for _ in range(2):
            ngram_hashes[:-1] = mix64(
                hashes[:-1] + ngram_hashes[1:] * (rows[:-1] == rows[1:])
            )
        min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(min_hashes, rows, ngram_hashes.view(np.int64))
        return [min_hashes]

    hashed = add_computed_columns(
        labelled, F.col("text"), {"family": "bigint"}, compute_min_hashes
    )
    deduplicated = top_rows_per_group(
        hashed, ["family", "label"], [F.xxhash64("text")], 1
    )
    return materialize(deduplicated.select("family", "label", "text"))


def _select_features(
    examples: DataFrame, grade_counts: dict[int, int], max_features: int
) -> np.ndarray:
    """Select the features most associated with higher grades, by deviance at their best split."""

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        return _to_list_arrays(
            len(texts), *_feature_values(TokenizedTexts(to_python_strings(texts)))
        )

    def compute_deviance(cutoff: int) -> Column:
        prior = sum(
            count for grade, count in grade_counts.items() if grade > cutoff
        ) / sum(grade_counts.values())
        high = F.sum(F.when(F.col("label") > cutoff, F.col("value")).otherwise(0))
        low = F.sum(F.when(F.col("label") <= cutoff, F.col("value")).otherwise(0))
        deviance = high * F.log(high / (high + low) / prior)
        deviance += F.coalesce(low * F.log(low / (high + low) / (1 - prior)), F.lit(0))
        return F.when(high / prior > MIN_ODDS * low / (1 - prior), F.round(deviance, 9))

    output_schema = {"feature": "array<bigint>", "value": "array<double>"}
    top_features = (
        add_computed_columns(examples, F.col("text"), output_schema, extract_features)
        .select("label", F.inline(F.arrays_zip(*output_schema)))
        .groupBy("feature")
        .agg(
            F.array_max(
                F.array(*map(compute_deviance, sorted(grade_counts)[:-1]))
            ).alias("leaning"),
            F.count("*").alias("texts"),
        )
        .filter(F.col("leaning").isNotNull() & (F.col("texts") > 1))
        .orderBy(F.desc("leaning"), "feature")
        .limit(max_features)
    )
    return np.sort(top_features.toArrow()["feature"].to_numpy())
