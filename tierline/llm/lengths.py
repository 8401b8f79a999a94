"""Exact token counts of a corpus, for every context limit at once.

The corpus is encoded once and aggregated to one row per distinct length. Totals, quantiles and
truncation statistics are then derived from the suffix sums of that histogram.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.sources.scratch import materialize

# Suffix sums run in parallel within bands of 64 lengths, then across bands. Populating k bands
# takes 32 * k * (k - 1) tokens, so the global window has under a million rows at 30T tokens.
_BAND_BITS = 6


def length_histogram(lengths_df: DataFrame, length_col: str = "n_tokens") -> DataFrame:
    """Return one row per distinct length ``n_tokens``, with the sums over all longer documents.

    ``documents`` and ``tokens`` are the counts for exactly this length, ``longer_documents`` and
    ``longer_tokens`` for all greater lengths. ``truncated_tokens`` is the corpus size when
    truncated to this length, and ``cumulative_share`` is the fraction of documents that fit.
    Null lengths count as 0, rows are not deduplicated, and empty input returns no rows.
    """
    length = F.coalesce(F.col(length_col).cast("bigint"), F.lit(0)).alias("n_tokens")
    counts_df = materialize(
        lengths_df.groupBy(length).agg(F.count("*").alias("documents"))
    )
    counts_df = counts_df.withColumns(
        {
            "tokens": F.col("n_tokens") * F.col("documents"),
            "band": F.shiftright("n_tokens", _BAND_BITS),
        }
    )
    measures = ("documents", "tokens")
    cross_band_window = Window.orderBy(F.desc("band"))
    total_window = cross_band_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    within_band_window = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
    bands_df = counts_df.groupBy("band").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    bands_df = bands_df.select(
        "band",
        *(
            (F.sum(name).over(cross_band_window) - F.col(name)).alias(f"above_{name}")
            for name in measures
        ),
        *(F.sum(name).over(total_window).alias(f"total_{name}") for name in measures),
    )
    suffix_sum_cols = {
        f"longer_{name}": F.col(f"above_{name}")
        + F.sum(name).over(within_band_window)
        - F.col(name)
        for name in measures
    }
    suffix_sums_df = counts_df.join(F.broadcast(bands_df), "band").withColumns(
        suffix_sum_cols
    )
    return suffix_sums_df.select(
        "n_tokens",
        *measures,
        *suffix_sum_cols,
        (F.col("total_tokens") - _excess_tokens("longer_", F.col("n_tokens"))).alias(
            "truncated_tokens"
        ),
        (_cumulative_documents() / F.col("total_documents")).alias("cumulative_share"),
        "total_documents",
        "total_tokens",
    )


def summarize_lengths(histogram_df: DataFrame) -> DataFrame:
    """Return one row: ``documents`` and ``tokens`` (0 if empty), ``shortest`` and ``longest``."""
    return histogram_df.agg(
        F.coalesce(F.max("total_documents"), F.lit(0)).alias("documents"),
        F.coalesce(F.max("total_tokens"), F.lit(0)).alias("tokens"),
        F.min("n_tokens").alias("shortest"),
        F.max("n_tokens").alias("longest"),
    )


def length_quantiles(
    histogram_df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each ``share``, return the smallest ``n_tokens`` covering that fraction of documents.

    An empty histogram returns no rows.
    """
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("a share lies between 0 and 1")
    decimal_probs = F.array(*(F.lit(Decimal(str(p))) for p in probabilities)).cast(
        "array<decimal(13,12)>"
    )
    return (
        histogram_df.withColumn("share", F.explode(decimal_probs))
        .filter(_cumulative_documents() >= F.col("share") * F.col("total_documents"))
        .groupBy(F.col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncated_totals(histogram_df: DataFrame, limits: Sequence[int]) -> DataFrame:
    """For each ``context_limit``, count ``cut_documents``, ``kept_tokens`` and ``lost_tokens``.

    Counts come from the suffix sum at the first length above the limit. An empty histogram
    returns no rows.
    """
    if any(limit < 0 for limit in limits):
        raise ValueError("a context limit is not negative")
    limit = F.col("context_limit")

    def sum_above_limit(name: str) -> Column:
        suffix_sum = F.when(
            F.col("n_tokens") > limit, F.col(name) + F.col(f"longer_{name}")
        )
        return F.max(suffix_sum.otherwise(0)).alias(f"cut_{name}")

    over_limit_df = (
        histogram_df.withColumn(
            "context_limit", F.explode(F.lit(list(limits)).cast("array<bigint>"))
        )
        .groupBy(limit, "total_tokens")
        .agg(sum_above_limit("documents"), sum_above_limit("tokens"))
    )
    lost_tokens = _excess_tokens("cut_", limit)
    kept_tokens = F.col("total_tokens") - lost_tokens
    return over_limit_df.select(
        limit,
        "cut_documents",
        kept_tokens.alias("kept_tokens"),
        lost_tokens.alias("lost_tokens"),
    )


def _cumulative_documents() -> Column:
    return F.col("total_documents") - F.col("longer_documents")


def _excess_tokens(prefix: str, limit: Column) -> Column:
    return F.col(f"{prefix}tokens") - limit * F.col(f"{prefix}documents")
