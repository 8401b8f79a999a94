"""Rank high-cardinality scores in one shuffle, without sending a whole group to a single task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.values import first_match
from tierline.operators.joins import join_lookup, salt
from tierline.sources.scratch import Lookup
from tierline.steps import map_concurrently

BANDS_PER_TASK = 4


def rank_in_bands(
    rows: DataFrame, score: Column, ranks: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Rank by a floating-point score, as in :func:`~tierline.operators.ordering.rank_rows`.

    Scores are bucketed into quantile bands. All ranks share one shuffle by band: each is computed
    within a band, then offset by the row count of the higher bands. A score on a band boundary,
    which includes every hot score, gets its own band. Those rows all tie, so they can be salted.
    """
    num_bands = BANDS_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    banded_df = _with_bands(
        rows.withColumn("_score", score.cast("double") + 0.0), num_bands
    )

    def compute_band_offsets(name: str) -> Lookup:
        window = Window.partitionBy(*ranks[name]).orderBy(F.desc("_band"))
        counts_df = banded_df.groupBy(*ranks[name], "_band").count()
        offset = F.sum("count").over(window) - F.col("count")
        return Lookup.of(counts_df.withColumn(name, offset).drop("count"))

    offset_lookups = map_concurrently(rows.sparkSession, compute_band_offsets, ranks)
    for group_cols, lookup in zip(ranks.values(), offset_lookups):
        banded_df = join_lookup(
            banded_df, lookup, [*group_cols, "_band"], nulls_equal=True
        )
    salted_df = banded_df.withColumn(
        "_part", F.when(F.col("_band") % 2 == 0, 0).otherwise(salt(num_bands))
    )
    band_windows = {
        name: Window.partitionBy("_band", "_part", *group_cols).orderBy(
            F.desc("_score")
        )
        for name, group_cols in ranks.items()
    }
    rank_cols = (
        (F.col(name) + F.rank().over(band_windows[name])).alias(name) for name in ranks
    )
    return salted_df.repartition("_band", "_part").select(*rows.columns, *rank_cols)


def _with_bands(scored_df: DataFrame, num_bands: int) -> DataFrame:
    """Add ``_band``, which increases with ``_score``. Odd bands hold one distinct score or null."""
    probabilities = [i / num_bands for i in range(1, num_bands)]
    quantiles = scored_df.approxQuantile("_score", probabilities, 0.1 / num_bands)
    boundaries = sorted({0.0, *filter(math.isfinite, quantiles)})
    splits = [-math.inf, *boundaries, math.inf]
    score = F.col("_score")
    bucketizer = Bucketizer(
        splits=splits, inputCol="_score", outputCol="_band", handleInvalid="keep"
    )
    max_finite_band = 2 * len(boundaries)
    special_cases = [
        (score.isNull(), -3),
        (score == -math.inf, -1),
        (score == math.inf, max_finite_band + 1),
        (F.isnan(score), max_finite_band + 3),
    ]
    finite_band = 2 * F.col("_band").cast("int") - score.isin(boundaries).cast("int")
    return bucketizer.transform(scored_df).withColumn(
        "_band", first_match(special_cases, finite_band)
    )
