"""Cumulative-link (proportional odds) regression on sparse features (McCullagh 1980).

One weighted sum of the features is compared with ordered thresholds: the chance that a row's
grade lies beyond threshold ``j`` is ``sigmoid(score - thresholds[j])``.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.batches import Batches, map_partitions
from tierline.llm.words import group_indices
from tierline.sources.scratch import materialize

ITERATIONS = 400
MIN_CELLS_PER_TASK = 2**20

_EPSILON = 1e-12
_SORT_COLUMNS = "order", "rank"


class SparseRows(NamedTuple):
    """The non-zero cells of a matrix with ``width`` columns."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """For each score and threshold, return the chance of a grade beyond that threshold."""
    return _sigmoid(scores[:, None] - thresholds)


def fit(
    features: SparseRows,
    ranks: np.ndarray,
    l1: float,
    l2: float,
    iterations: int = ITERATIONS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and rising thresholds that best explain ``ranks``, counted from 0.

    Weights are penalised and not negative, so no added word can lower a score. The thresholds
    are fitted as a first one and positive gaps. The optimiser is resilient propagation, which
    follows only the signs of the gradient and so treats rare and common features alike.
    """
    gradient = partial(_gradient, features, ranks)
    return _run_gradient_descent(
        gradient, features.width, int(ranks.max()), l1, l2, iterations
    )


def fit_distributed(
    rows: DataFrame,
    width: int,
    l1: float,
    l2: float,
    iterations: int = ITERATIONS,
    task_cells: int = MIN_CELLS_PER_TASK,
) -> tuple[np.ndarray, np.ndarray]:
    """Do the ``fit`` on all rows of a table: ``columns``, their ``values``, ``rank`` and ``order``.

    The executors keep the rows and add up each step's gradient. A table of up to ``task_cells``
    is fetched instead, which gives the same sums without a job for each step.
    """
    rows = materialize(rows)
    cells, cuts = rows.agg(F.sum(F.size("columns") + 1), F.max("rank")).first()
    if cells <= task_cells:
        fetched = rows.toArrow().sort_by(
            [(name, "ascending") for name in _SORT_COLUMNS]
        )
        return fit(*_as_arrays(fetched, width), l1, l2, iterations)

    def pack(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            yield ([pickle.dumps(_as_arrays(batch, width))],)

    def gradient(weights: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        return blocks.map(lambda block: _gradient(*block, weights, thresholds)).sum()

    tasks = min(
        ceil(cells / task_cells), rows.sparkSession.sparkContext.defaultParallelism
    )
    dealt = rows.repartition(tasks, *_SORT_COLUMNS).sortWithinPartitions(*_SORT_COLUMNS)
    packed = map_partitions(dealt, {"block": "binary"}, pack)
    blocks = packed.rdd.map(lambda row: pickle.loads(row.block))
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _run_gradient_descent(gradient, width, cuts, l1, l2, iterations)
    finally:
        blocks.unpersist()


def _as_arrays(
    rows: pa.Table | pa.RecordBatch, width: int
) -> tuple[SparseRows, np.ndarray]:
    sizes = pc.list_value_length(rows["columns"]).to_numpy()
    cells = (pc.list_flatten(rows[name]).to_numpy() for name in ("columns", "values"))
    return SparseRows(group_indices(sizes), *cells, width), rows["rank"].to_numpy()


def _run_gradient_descent(
    gradient_at: Callable[[np.ndarray, np.ndarray], np.ndarray],
    width: int,
    cuts: int,
    l1: float,
    l2: float,
    iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    lowest = np.concatenate([np.zeros(width), [-np.inf], np.full(cuts - 1, 1e-6)])
    point = np.concatenate([np.zeros(width + 1), np.ones(cuts - 1)])
    steps = np.full(len(point), 0.1)
    previous = np.zeros(len(point))
    for _ in range(iterations):
        gradient = gradient_at(point[:width], np.cumsum(point[width:]))
        gradient[:width] += l1 + l2 * point[:width]
        direction = np.where((point <= lowest) & (gradient > 0), 0, np.sign(gradient))
        turned = direction * previous
        steps = np.clip(
            steps * np.select([turned > 0, turned < 0], [1.2, 0.5], 1), 1e-6, 2
        )
        previous = np.where(turned < 0, 0, direction)
        point = np.maximum(point - previous * steps, lowest)
    return point[:width], np.cumsum(point[width:])


def _gradient(
    features: SparseRows, ranks: np.ndarray, weights: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Differentiate the negative log-likelihood by the weights, first threshold and gaps."""
    rows, columns, values, width = features
    scores = np.bincount(rows, values * weights[columns], len(ranks))
    limits = np.concatenate([[-np.inf], thresholds, [np.inf]])
    reached = _sigmoid(scores - limits[ranks])
    passed = _sigmoid(scores - limits[ranks + 1])
    by_weight = np.bincount(columns, values * (reached + passed - 1)[rows], width)
    squeeze = 1 / np.maximum(np.expm1(np.minimum(np.diff(limits), 50)), _EPSILON)[ranks]
    by_limit = np.bincount(ranks, 1 - reached + squeeze, len(limits))
    by_limit -= np.bincount(ranks + 1, passed + squeeze, len(limits))
    return np.concatenate([by_weight, np.cumsum(by_limit[-2:0:-1])[::-1]])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
