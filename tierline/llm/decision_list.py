"""Decision lists of interpretable threshold rules, learned by sequential covering.

Implements incremental reduced-error pruning (Fürnkranz and Widmer 1994, Cohen 1995): grow a
conjunction on two thirds of the examples, prune it on the remaining third, remove the examples
it covers, and repeat as long as the next rule generalises to the holdout set.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tierline.functions.values import all_of


class Condition(NamedTuple):
    """A threshold predicate on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features: Mapping | Column) -> np.ndarray | Column:
        """Evaluate the condition on a mapping of feature names to arrays, or on a Spark struct."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"


class Rule(NamedTuple):
    """A conjunction of conditions with its true (``right``) and false (``wrong``) positive counts.

    The counts exclude examples covered by earlier rules in the list.
    """

    conditions: tuple[Condition, ...]
    right: int
    wrong: int

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules that predict the positive class; a row that matches none is negative."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Column) -> Column:
        """Build a CASE expression returning the text of a struct's first matching rule, or null."""
        case_expr = F.when(F.lit(False), F.lit(""))
        for rule in self.rules:
            case_expr = case_expr.when(
                all_of(cond.holds(features) for cond in rule.conditions), str(rule)
            )
        return case_expr


@dataclass(frozen=True)
class RuleParams:
    """Hyperparameters for rule learning.

    A rule needs at least ``min_covered`` true positives and a precision of ``min_precision``.
    During growing and pruning, negative examples have weight ``wrong_cost`` relative to positive
    ones, and thresholds should clear them by ``margin`` times their interquartile range.
    """

    max_rules: int = 24
    max_conditions: int = 4
    min_precision: float = 0.75
    min_covered: int = 2
    wrong_cost: float = 1.0
    margin: float = 0.0


class Split(NamedTuple):
    """A condition with its information gain and, as a tie-breaker, the gap around its threshold."""

    gain: float = 0.0
    gap: float = 0.0
    condition: Condition | None = None


class ValueBins(NamedTuple):
    """Histogram bins in ascending order, each with its minimum, maximum and class counts."""

    low: np.ndarray
    high: np.ndarray
    positives: np.ndarray
    negatives: np.ndarray

    def gains(self, fp_cost: float, spared: np.ndarray | int = 0) -> np.ndarray:
        """Return the gain of splitting after each bin, leaving ``spared`` negatives uncovered."""
        tp = np.cumsum(self.positives)
        fp = np.cumsum(self.negatives)
        base_rate = tp[-1] / (tp[-1] + fp_cost * fp[-1])
        gains, has_positives = np.zeros(len(tp)), tp > 0
        tp = tp[has_positives]
        fp = (fp - spared)[has_positives]
        gains[has_positives] = tp * np.log2(tp / (tp + fp_cost * fp) / base_rate)
        return gains

    def may_reach(self, min_gain: float, fp_cost: float) -> np.ndarray:
        """Flag bins where an interior threshold could beat both edges and reach ``min_gain``."""
        upper_bound = self.gains(fp_cost, spared=self.negatives)
        return (
            (upper_bound >= min_gain)
            & (upper_bound > 0)
            & (self.positives > 0)
            & (self.negatives > 0)
        )

    def best_cut(
        self, feature: str, above: bool, stddev: float, fp_cost: float
    ) -> Split:
        """Return the best split between adjacent bins. For ``above``, bins hold negated values."""
        gains = np.where(self.high[:-1] != self.low[1:], self.gains(fp_cost)[:-1], 0)
        if gains.max(initial=0) <= 0:
            return Split()
        best_idx = np.argmax(gains)
        bounds = np.array([self.high[best_idx], self.low[best_idx + 1]])
        low, high = sorted((-bounds if above else bounds).tolist())
        condition = Condition(feature, above, _choose_threshold(low, high))
        return Split(gains[best_idx], (high - low) / stddev, condition)


class Examples(Protocol):
    """The training set interface required by sequential covering."""

    def tally(self) -> tuple[int, int]:
        """Count the positive and negative examples."""

    def divide(self, conditions: Sequence[Condition]) -> tuple[Examples, Examples]:
        """Split the examples into those that match all conditions and the rest."""

    def thirds(self) -> Iterator[tuple[Examples, Examples]]:
        """Yield ``(holdout, train)`` for each of three stratified folds, assigned round-robin."""

    def cuts(self, params: RuleParams) -> list[Split]:
        """Return a split per feature and direction, including all those with the highest gain."""


def learn_rules(
    features: Mapping[str, Sequence[float]],
    labels: Sequence[bool],
    params: RuleParams = RuleParams(),
) -> DecisionList:
    """Learn rules that cover the positive examples; ``features`` holds one sequence per feature.

    Example order can be arbitrary but must be deterministic. Returns an empty decision list
    unless both classes are present.
    """
    arrays = {name: np.asarray(column, float) for name, column in features.items()}
    return run_sequential_covering(
        _InMemoryExamples(arrays, np.asarray(labels, bool)), params
    )


def run_sequential_covering(
    examples: Examples, params: RuleParams = RuleParams()
) -> DecisionList:
    """Learn rules one at a time, each from the examples not covered by earlier rules."""
    rules = []
    while len(rules) < params.max_rules and all(examples.tally()):
        candidates = (
            _learn_next_rule(examples, *fold, params) for fold in examples.thirds()
        )
        if not (rule := next(filter(None, candidates), None)):
            break
        rules.append(rule)
        _, examples = examples.divide(rule.conditions)
    return DecisionList(tuple(rules))


@dataclass(frozen=True, eq=False)
class _InMemoryExamples:
    """An in-memory ``Examples`` implementation backed by NumPy arrays."""

    values: Mapping[str, np.ndarray]
    positive: np.ndarray

    def tally(self) -> tuple[int, int]:
        return int(self.positive.sum()), int((~self.positive).sum())

    def divide(
        self, conditions: Sequence[Condition]
    ) -> tuple[_InMemoryExamples, _InMemoryExamples]:
        is_covered = np.logical_and.reduce(
            [cond.holds(self.values) for cond in conditions]
        )
        return self._only(is_covered), self._only(~is_covered)

    def thirds(self) -> Iterator[tuple[_InMemoryExamples, _InMemoryExamples]]:
        rank_in_class = np.where(
            self.positive, np.cumsum(self.positive), np.cumsum(~self.positive)
        )
        for fold in range(3):
            is_holdout = rank_in_class % 3 == fold
            yield self._only(is_holdout), self._only(~is_holdout)

    def cuts(self, params: RuleParams) -> list[Split]:
        return [
            self._cut(feature, above, params)
            for feature in self.values
            for above in (True, False)
        ]

    def _cut(self, feature: str, above: bool, params: RuleParams) -> Split:
        column = self.values[feature]
        is_positive = self.positive
        iqr = np.ptp(np.percentile(column[~is_positive], [25, 75]))
        column = (-column if above else column) - ~is_positive * params.margin * iqr
        order = np.argsort(column)
        bins = ValueBins(
            column[order], column[order], is_positive[order], ~is_positive[order]
        )
        return bins.best_cut(feature, above, column.std(), params.wrong_cost)

    def _only(self, mask: np.ndarray) -> _InMemoryExamples:
        values = {name: column[mask] for name, column in self.values.items()}
        return _InMemoryExamples(values, self.positive[mask])


def _learn_next_rule(
    examples: Examples, holdout: Examples, train: Examples, params: RuleParams
) -> Rule | None:
    """Grow a rule on ``train``, prune it on ``holdout``, and return it if it passes validation."""
    if not (unpruned := _grow_rule(train, params)):
        return None
    conditions = _prune_rule(unpruned, holdout, params.wrong_cost)
    tp, fp = _count_covered(conditions, examples)
    holdout_tp, holdout_fp = _count_covered(conditions, holdout)
    is_precise = tp >= max(params.min_covered, params.min_precision * (tp + fp))
    return Rule(conditions, tp, fp) if is_precise and holdout_tp > holdout_fp else None


def _count_covered(
    conditions: Sequence[Condition], examples: Examples
) -> tuple[int, int]:
    covered, _ = examples.divide(conditions)
    return covered.tally()


def _grow_rule(examples: Examples, params: RuleParams) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until no negative example is covered."""
    conditions = []
    while len(conditions) < params.max_conditions and all(examples.tally()):
        best_split = max(
            examples.cuts(params), key=lambda split: (split.gain, split.gap)
        )
        if best_split.gain <= 0:
            break
        conditions.append(best_split.condition)
        examples, _ = examples.divide([best_split.condition])
    return tuple(conditions)


def _choose_threshold(low: float, high: float) -> float:
    """Choose a threshold with few decimal places in the middle half of the interval."""
    midpoint = (low + high) / 2
    candidates = (round(midpoint, digits) for digits in range(12))
    return next(
        (value for value in candidates if abs(value - midpoint) < (high - low) / 4), low
    )


def _prune_rule(
    unpruned: tuple[Condition, ...], holdout: Examples, fp_cost: float
) -> tuple[Condition, ...]:
    """Keep the shortest prefix of the rule that minimises weighted error on the holdout set."""

    def score_prefix(conditions: Sequence[Condition]) -> float:
        tp, fp = _count_covered(conditions, holdout)
        return tp - fp_cost * fp

    best_prefix = max(
        (unpruned[:length] for length in range(1, len(unpruned) + 1)), key=score_prefix
    )
    # Deduplicate by feature and direction, keeping the last bound because it is the tightest.
    return tuple({(cond.statistic, cond.above): cond for cond in best_prefix}.values())
