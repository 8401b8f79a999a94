"""Spark MLlib random forests for feature importance and scoring.

MLlib only splits at bin edges, and its equal-frequency bins cannot isolate the few outliers that
dominate squared error. Features are therefore pre-binned here, with extra edges in the tails and
around the outliers, and MLlib is configured to preserve every bin.

When two features split a node equally well, MLlib always picks the first, inflating its importance.
To offset this bias, each forest consists of two sub-forests trained with opposite feature orders.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.values import clip, round_for_comparison
from tierline.operators.quantiles import get_values_at_positions
from tierline.sources.records import from_records
from tierline.sources.scratch import materialize
from tierline.steps import run_concurrently

NUM_TREES = 100

# Bin edges come from exact quantiles over all rows, plus the feature values of this many outliers.
NUM_OUTLIER_ROWS = 48

_TAIL_QUANTILES = 2.0 ** -np.arange(7, 14)
_EDGE_QUANTILES = np.concatenate(
    [_TAIL_QUANTILES, np.linspace(0, 1, 97), 1 - _TAIL_QUANTILES]
)
# MLlib samples maxBins squared rows (about two billion here) to find distinct values.
_MAX_BINS = 46_340
_STATISTICS_MB_PER_TASK = 48

# Partition count is sqrt(rows / scale): a billion rows give 1,000 partitions of a million each.
_PARTITION_SCALE = 1000


@dataclass(frozen=True)
class _SubForest:
    """Half of a forest's trees and the feature order they were trained with."""

    features: Sequence[str]
    model: RandomForestRegressionModel | RandomForestClassificationModel

    def add_estimate(self, rows: DataFrame, sum_col: str) -> DataFrame:
        scored_df = self.model.transform(
            rows.withColumn("features", _feature_vector(self.features))
        )
        is_classifier = isinstance(self.model, RandomForestClassificationModel)
        prediction = (
            vector_to_array(F.col("probability"))[1]
            if is_classifier
            else F.col("prediction")
        )
        return scored_df.withColumn(sum_col, F.col(sum_col) + prediction).select(
            *rows.columns
        )


@dataclass(frozen=True)
class Forest:
    """A fitted random forest and its training data. It has no trees if the label is constant."""

    rows: DataFrame
    features: Sequence[str]
    label_range: tuple[float, float]
    halves: Sequence[_SubForest] = ()
    bins: Bucketizer | None = None
    label_centre: float = 0.0
    label_scale: float = 1.0

    def importances(self) -> DataFrame:
        """Return each ``feature``'s impurity-based importance as a percentage, highest first."""
        weights = dict.fromkeys(self.features, 0.0)
        for subforest in self.halves:
            for name, weight in zip(
                subforest.features, subforest.model.featureImportances.toArray()
            ):
                weights[name] += float(weight)
        total = sum(weights.values()) or 1
        ranked = sorted(weights, key=weights.get, reverse=True)
        records = {
            "feature": ranked,
            "importance": [100 * weights[n] / total for n in ranked],
        }
        schema = {"feature": "string", "importance": "double"}
        return from_records(self.rows.sparkSession, records, schema)

    def score(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted label or, for a classifier, the probability of label 1."""
        low, high = self.label_range
        if not self.halves:
            return rows.withColumn(output_col, F.lit(low))
        scored_df = _apply_bins(rows, self.features, self.bins).withColumn(
            output_col, F.lit(0.0)
        )
        for subforest in self.halves:
            scored_df = subforest.add_estimate(scored_df, output_col)
        prediction = self.label_centre + self.label_scale * F.col(output_col) / len(
            self.halves
        )
        return scored_df.withColumn(output_col, clip(prediction, low, high)).drop(
            *self.bins.getOutputCols()
        )


def fit_regressor(
    rows: DataFrame,
    features: Sequence[str],
    label_col: str,
    depth: int,
    seed: int,
    num_trees: int = NUM_TREES,
) -> Forest:
    """Fit a regressor on rows without missing values, considering all features at each split."""
    estimator = RandomForestRegressor(
        numTrees=num_trees, maxDepth=depth, seed=seed, featureSubsetStrategy="all"
    )
    return _fit_forest(estimator, rows, features, label_col)


def fit_classifier(
    rows: DataFrame,
    features: Sequence[str],
    label_col: str,
    depth: int,
    seed: int,
    num_trees: int = NUM_TREES,
) -> Forest:
    """Fit a 0/1 classifier on rows without missing values, with sqrt(n) of n features per split."""
    estimator = RandomForestClassifier(
        numTrees=num_trees, maxDepth=depth, seed=seed, featureSubsetStrategy="sqrt"
    )
    return _fit_forest(estimator, rows, features, label_col)


def _fit_forest(
    estimator: RandomForestRegressor | RandomForestClassifier,
    rows: DataFrame,
    features: Sequence[str],
    label_col: str,
) -> Forest:
    """Fit deterministically: the same data and seed produce the same forest on any cluster."""
    training_df = materialize(rows.dropna(subset=[*features, label_col]))
    label = F.col(label_col).cast("double")
    row_count, low, high = training_df.agg(
        F.count("*"), F.min(label), F.max(label)
    ).first()
    if low == high:
        return Forest(training_df, features, (low or 0.0, high or 0.0))

    bucketizer, median = _choose_bins(training_df, row_count, features, label)
    # Centering and scaling the label doesn't affect splits but makes its variance more precise.
    center, scale = (
        (median, high - low) if isinstance(estimator, RandomForestRegressor) else (0, 1)
    )
    # Every partition emits statistics for every active node, so use a few large partitions.
    num_partitions = max(2, math.ceil(math.sqrt(row_count / _PARTITION_SCALE)))
    binned_df = _apply_bins(
        _repartition_deterministically(training_df, num_partitions),
        features,
        bucketizer,
    ).select(*bucketizer.getOutputCols(), ((label - center) / scale).alias("label"))

    def fit_subforest(feature_order: Sequence[str], seed: int) -> _SubForest:
        params = {
            estimator.numTrees: math.ceil(estimator.getNumTrees() / 2),
            estimator.seed: seed,
            estimator.maxBins: _MAX_BINS,
            estimator.maxMemoryInMB: _STATISTICS_MB_PER_TASK,
        }
        assembled_df = binned_df.select(
            _feature_vector(feature_order).alias("features"), "label"
        )
        # Copying drops the training summary, which references the session and can't be serialized.
        return _SubForest(feature_order, estimator.fit(assembled_df, params).copy())

    binned_df.persist()
    try:
        # MLlib consumes one seed per partition, so offset the second seed by the partition count.
        subforests = run_concurrently(
            rows.sparkSession,
            lambda: fit_subforest(features, estimator.getSeed()),
            lambda: fit_subforest(features[::-1], estimator.getSeed() + num_partitions),
        )
    finally:
        binned_df.unpersist()
    return Forest(
        training_df, features, (low, high), subforests, bucketizer, center, scale
    )


def _choose_bins(
    rows: DataFrame, row_count: int, features: Sequence[str], label: Column
) -> tuple[Bucketizer, float]:
    """Return a bucketizer for all features and the median label used to identify outliers."""
    values = [
        round_for_comparison(F.col(name).cast("double")).alias(name)
        for name in features
    ]
    labeled_df = rows.select(*values, label.alias("_label"))
    # A quantile sketch would be cheaper, but its result depends on partitioning and row order.
    positions = np.ceil(_EDGE_QUANTILES * (row_count - 1)).astype(int).tolist()
    median_positions = [(row_count - 1) // 2, row_count // 2]
    order_stats = get_values_at_positions(
        labeled_df, labeled_df.columns, positions + median_positions
    ).collect()
    value_at = {(name, position): value for name, position, value in order_stats}
    median = sum(value_at["_label", position] for position in median_positions) / 2
    deviation = F.abs(F.col("_label") - median)
    tiebreaker = F.xxhash64(*labeled_df.columns)
    outliers = (
        labeled_df.orderBy(deviation.desc(), tiebreaker)
        .limit(NUM_OUTLIER_ROWS)
        .toArrow()
    )

    def compute_bin_edges(name: str) -> list[float]:
        quantiles = [value_at[name, position] for position in positions]
        outlier_values = outliers[name].to_numpy()
        edges = np.unique(
            np.concatenate(
                [quantiles, outlier_values, np.nextafter(outlier_values, np.inf)]
            )
        )
        return [-math.inf, *(edges[np.isfinite(edges)].tolist() or [0.0]), math.inf]

    bucketizer = Bucketizer(
        splitsArray=[compute_bin_edges(name) for name in features],
        inputCols=[f"_value_{name}" for name in features],
        outputCols=[f"_bin_{name}" for name in features],
    )
    return bucketizer, median


def _apply_bins(
    rows: DataFrame, features: Sequence[str], bucketizer: Bucketizer
) -> DataFrame:
    values = (round_for_comparison(F.col(name).cast("double")) for name in features)
    input_cols = dict(zip(bucketizer.getInputCols(), values))
    return bucketizer.transform(rows.withColumns(input_cols)).drop(*input_cols)


def _repartition_deterministically(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Partition and sort rows by their values, since MLlib samples by partition and position."""
    sort_cols = [
        round_for_comparison(F.col(name)) if data_type == "double" else F.col(name)
        for name, data_type in rows.dtypes
    ]
    return rows.repartition(num_partitions, *sort_cols).sortWithinPartitions(*sort_cols)


def _feature_vector(features: Sequence[str]) -> Column:
    return array_to_vector(F.array(*(f"_bin_{name}" for name in features)))
