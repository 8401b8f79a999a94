"""A brute-force random forest that tries every split, as a reference for feature importances."""

from __future__ import annotations

import numpy as np


def importances(
    features, labels, depth: int, per_split: int, num_trees: int = 100
) -> np.ndarray:
    """Return feature importances as percentages. For 0/1 labels, variance is half the Gini impurity."""
    features, labels = np.asarray(features, float), np.asarray(labels, float)
    rng = np.random.default_rng(0)

    def find_best_split(indices: np.ndarray, feature: int) -> tuple[float, int, float]:
        indices = indices[np.argsort(features[indices, feature])]
        values = features[indices, feature]
        left_sizes = np.arange(1, len(indices))
        residual_sums = np.cumsum(labels[indices] - labels[indices].mean())[:-1]
        gains = (
            residual_sums**2
            * len(indices)
            / (left_sizes * left_sizes[::-1])
            * (values[:-1] < values[1:])
        )
        return gains.max(), feature, values[gains.argmax()]

    def grow_tree(
        indices: np.ndarray, remaining_depth: int, feature_gains: np.ndarray
    ) -> np.ndarray:
        if remaining_depth and np.ptp(labels[indices]):
            candidates = rng.permutation(features.shape[1])[:per_split]
            splits = (find_best_split(indices, candidate) for candidate in candidates)
            gain, feature, threshold = max(splits, key=lambda split: split[0])
            if gain > 0:
                feature_gains[feature] += gain
                left_mask = features[indices, feature] <= threshold
                grow_tree(indices[left_mask], remaining_depth - 1, feature_gains)
                grow_tree(indices[~left_mask], remaining_depth - 1, feature_gains)
        return feature_gains

    bootstrap_samples = (
        rng.integers(len(labels), size=len(labels)) for _ in range(num_trees)
    )
    gains_per_tree = [
        grow_tree(indices, depth, np.zeros(features.shape[1]))
        for indices in bootstrap_samples
    ]
    return 100 * np.mean(
        [feature_gains / feature_gains.sum() for feature_gains in gains_per_tree],
        axis=0,
    )


def pairwise_auc(labels, scores) -> float:
    """Return ROC AUC as the fraction of correctly ranked positive-negative pairs; ties count half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def explained_variance(observed, predicted) -> float:
    """Return the fraction of variance explained by the predictions (R-squared)."""
    return 1 - np.mean(np.subtract(observed, predicted) ** 2) / np.var(observed)
