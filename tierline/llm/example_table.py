"""Train a decision list on a table of any size, finding the same thresholds as a full sort.

Spark builds a histogram of each feature. Only bins that could still contain the best threshold
are subdivided and recounted, until each holds a single value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.values import all_of
from tierline.llm import decision_list
from tierline.llm.decision_list import (
    Condition,
    Split,
    DecisionList,
    RuleParams,
    ValueBins,
)
from tierline.operators.ordering import with_row_number
from tierline.sources.scratch import materialize

MAX_LOCAL_ROWS = 250_000

_RANGES_PER_PASS = 2**15


def learn(
    examples: DataFrame, params: RuleParams, local_rows: int = MAX_LOCAL_ROWS
) -> DecisionList:
    """Train on all rows, given a finite ``statistics`` struct, ``positive`` and a unique ``order``.

    Up to ``local_rows`` rows are collected to the driver to avoid many small jobs; rules are identical.
    """
    dataset = DistributedExamples(
        materialize(examples.select("statistics", "positive", "order"))
    )
    if sum(dataset.tally()) > local_rows:
        return decision_list.run_sequential_covering(dataset, params)
    collected = dataset.rows.toArrow().sort_by("order").flatten()
    features = {
        name: collected[f"statistics.{name}"].to_numpy() for name in dataset.names
    }
    return decision_list.learn_rules(features, collected["positive"].to_numpy(), params)


@dataclass(frozen=True, eq=False)
class DistributedExamples:
    """``Examples`` implementation backed by a Spark DataFrame."""

    rows: DataFrame

    @property
    def names(self) -> list[str]:
        return self.rows.schema["statistics"].dataType.names

    def tally(self) -> tuple[int, int]:
        return tuple(self.rows.agg(*_class_counts()).first())

    def divide(
        self, conditions: Sequence[Condition]
    ) -> tuple[DistributedExamples, DistributedExamples]:
        covered = all_of(
            condition.holds(F.col("statistics")) for condition in conditions
        )
        return DistributedExamples(self.rows.filter(covered)), DistributedExamples(
            self.rows.filter(~covered)
        )

    def thirds(self) -> Iterator[tuple[DistributedExamples, DistributedExamples]]:
        numbered_df = with_row_number(self.rows, ["positive", "order"], "number")
        class_row_number = F.col("number") - F.when(
            F.col("positive"), self.tally()[1]
        ).otherwise(0)
        for fold in range(3):
            is_holdout = class_row_number % 3 == fold
            yield tuple(
                DistributedExamples(numbered_df.filter(predicate).drop("number"))
                for predicate in (is_holdout, ~is_holdout)
            )

    def cuts(self, params: RuleParams) -> list[Split]:
        def select_candidate_bins(histograms: list[ValueBins]) -> list[np.ndarray]:
            best_gain = max(bins.gains(params.wrong_cost).max() for bins in histograms)
            return [bins.may_reach(best_gain, params.wrong_cost) for bins in histograms]

        iqrs = self._spreads()
        split_specs = list(product(self.names, (True, False)))
        columns = []
        for name, above in split_specs:
            value = F.col("statistics")[name] * (-1.0 if above else 1.0)
            shift = F.when(F.col("positive"), 0.0).otherwise(params.margin * iqrs[name])
            columns.append(value - shift)
        stddevs = self.rows.agg(*map(F.stddev_pop, columns)).first()
        split_stats = zip(
            split_specs,
            _compute_value_bins(self.rows, columns, select_candidate_bins),
            stddevs,
        )
        return [
            bins.best_cut(*spec, stddev, params.wrong_cost)
            for spec, bins, stddev in split_stats
        ]

    def _spreads(self) -> dict[str, float]:
        """Return each feature's exact interquartile range among the negative examples."""
        quartile_ranks = (self.tally()[1] - 1) * np.array([0.25, 0.75])
        adjacent_ranks = np.stack(
            [np.floor(quartile_ranks), np.ceil(quartile_ranks)], axis=1
        )

        def find_bin_indices(bins: ValueBins) -> np.ndarray:
            return np.searchsorted(
                np.cumsum(bins.negatives), adjacent_ranks, side="right"
            )

        def select_quartile_bins(histograms: list[ValueBins]) -> list[np.ndarray]:
            return [
                np.isin(np.arange(len(bins.low)), find_bin_indices(bins))
                for bins in histograms
            ]

        def compute_iqr(bins: ValueBins) -> float:
            lower, upper = map(
                np.quantile, bins.low[find_bin_indices(bins)], quartile_ranks % 1
            )
            return float(upper - lower)

        columns = [F.col("statistics")[name].cast("double") for name in self.names]
        feature_bins = _compute_value_bins(
            self.rows.filter(~F.col("positive")), columns, select_quartile_bins
        )
        return dict(zip(self.names, map(compute_iqr, feature_bins)))


def _class_counts() -> list[Column]:
    positive = F.col("positive")
    return [
        F.count_if(positive).alias("positives"),
        F.count_if(~positive).alias("negatives"),
    ]


def _compute_value_bins(
    rows: DataFrame,
    columns: Sequence[Column],
    select_bins: Callable[[list[ValueBins]], list[np.ndarray]],
) -> list[ValueBins]:
    """Bin each column, refining until every bin chosen by ``select_bins`` holds a single value."""
    values_df = rows.select(
        "positive", F.posexplode(F.array(*columns)).alias("column", "value")
    )
    agg_exprs = (
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        *_class_counts(),
    )
    widths = np.full(len(columns), np.inf)

    def assign_bin() -> Column:
        return F.rint(F.col("value") / F.lit(widths.tolist())[F.col("column")]).alias(
            "slot"
        )

    bin_stats = values_df.groupBy("column", assign_bin()).agg(*agg_exprs).toArrow()
    while True:
        bin_stats = bin_stats.sort_by([("column", "ascending"), ("low", "ascending")])
        bounds = np.searchsorted(
            bin_stats["column"].to_numpy(), np.arange(1, len(columns))
        )
        fields = (
            np.split(bin_stats[name].to_numpy(), bounds) for name in ValueBins._fields
        )
        histograms = list(map(ValueBins, *fields))
        spans = (
            bin_stats["high"].to_numpy() - bin_stats["low"].to_numpy()
        ) * np.hstack(select_bins(histograms))
        if not spans.any():
            return histograms
        coarse_bins = bin_stats.filter(spans > 0).select(
            ["column", "slot", "low", "high"]
        )
        lookup_df = F.broadcast(rows.sparkSession.createDataFrame(coarse_bins))
        selected_df = values_df.select("*", assign_bin()).join(
            lookup_df, ["column", "slot"]
        )
        selected_df = selected_df.filter(
            F.col("value").between(F.col("low"), F.col("high"))
        )
        num_sub_bins = max(_RANGES_PER_PASS // len(coarse_bins), 2)
        max_spans = np.array(
            [column_spans.max() or np.inf for column_spans in np.split(spans, bounds)]
        )
        # Division by a power of two is exact, so even adjacent floats eventually get separate bins.
        widths = 2 ** np.floor(np.log2(max_spans / num_sub_bins))
        refined_bins = selected_df.groupBy(
            "column", assign_bin(), F.col("low").alias("parent")
        ).agg(*agg_exprs)
        refined_bins = refined_bins.drop("parent").toArrow().cast(bin_stats.schema)
        bin_stats = pa.concat_tables([bin_stats.filter(spans == 0), refined_bins])
