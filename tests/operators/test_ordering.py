"""Tests for row numbering, ranking and quantiles across range partitions against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.building import create_df
from tests.support.comparing import assert_rows, values
from tests.support.plans import physical_plan
from tierline.operators import bands, ordering
from tierline.operators.quantiles import approximate_quantiles, exact_quantiles

pytestmark = pytest.mark.usefixtures("many_partitions")

_rng = random.Random(3)
SKEWED_ROWS = [
    (
        _rng.choice(["hot"] * 6 + ["a", "b", None, f"lone {number}"]),
        _rng.choice([5.0, None, float(_rng.randrange(-40, 40))]),
    )
    for number in range(600)
]


@pytest.fixture
def skewed(spark):
    return create_df(spark, "team string, score double", SKEWED_ROWS)


def get_team_scores(team):
    return [
        score
        for row_team, score in SKEWED_ROWS
        if row_team == team and score is not None
    ]


def test_row_numbers_are_consecutive_and_follow_sort_order(skewed):
    numbered = ordering.with_row_number(
        skewed, [F.desc_nulls_last("score")], "n"
    ).orderBy("n")
    scores = sorted(
        (score for _, score in SKEWED_ROWS), key=lambda s: (s is None, -(s or 0))
    )
    assert [(row.n, row.score) for row in numbered.collect()] == list(
        enumerate(scores, start=1)
    )
    assert_rows(numbered.drop("n"), SKEWED_ROWS)


def test_duplicate_rows_are_spread_across_range_partitions(spark):
    duplicates_df = spark.range(0, 8000, numPartitions=8).select(
        F.lit("same").alias("text")
    )
    numbered = ordering.with_row_number(duplicates_df, ["text"], "n")
    assert len(numbered.inputFiles()) >= 4
    assert sorted(values(numbered, "n")) == list(range(1, 8001))


@pytest.mark.parametrize("rank_rows", [ordering.rank_rows, bands.rank_in_bands])
def test_ranks_match_brute_force(skewed, rank_rows):
    def rank(score, scores):
        return 1 + sum(
            other is not None and (score is None or other > score) for other in scores
        )

    all_scores = [score for _, score in SKEWED_ROWS]
    expected = [
        (t, s, rank(s, all_scores), rank(s, get_team_scores(t))) for t, s in SKEWED_ROWS
    ]
    rank_specs = {"overall": [], "in_team": ["team"]}
    assert_rows(rank_rows(skewed, F.col("score"), rank_specs), expected)


def test_rank_in_bands_uses_one_shuffle_and_handles_special_floats(spark):
    scores = [np.nan, np.inf, np.inf, 1e300, 0.0, -0.0, -1.0, -np.inf, None]
    df = create_df(spark, "n int, score double", enumerate(scores))
    ranked = bands.rank_in_bands(df, F.col("score"), {"overall": [], "alone": ["n"]})
    assert physical_plan(ranked).count(") Exchange") == 1
    assert values(ranked.orderBy("n"), "overall") == [1, 2, 2, 4, 5, 5, 7, 8, 9]


def test_running_total_splits_hot_key_across_range_partitions(spark):
    df = spark.range(1000).withColumn("team", F.lit("hot"))
    totals = ordering.with_running_total(df, F.col("id"), ["id"], by=["team"])
    assert len(totals.inputFiles()) >= 4
    assert_rows(
        totals, [(n, "hot", sum(range(n)), sum(range(1000))) for n in range(1000)]
    )


def test_top_rows_assigns_distinct_positions_to_duplicates(spark):
    df = create_df(
        spark,
        "team string, n int",
        [("a", 1), ("a", 9), ("a", 9), ("b", 5), ("b", None)],
    )
    order_by = [F.desc("n")]
    assert_rows(
        ordering.top_rows(df, order_by, 3), [(1, "a", 9), (2, "a", 9), (3, "b", 5)]
    )
    assert sorted(values(ordering.top_rows(df, order_by, 50), "position")) == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert_rows(
        ordering.top_rows_per_group(df, ["team"], order_by, 2),
        [("a", 9, 1), ("a", 9, 2), ("b", 5, 1), ("b", None, 2)],
    )


@pytest.mark.parametrize("size", [0, 3, 40])
def test_slice_rows_matches_python_slicing(spark, size):
    slices = {
        "head": slice(5),
        "most": slice(-5),
        "last": slice(-1, None),
        "middle": slice(2, -30),
    }
    df = spark.range(size).select((F.col("id") * 10).alias("n"))
    expected = [(name, i, i * 10) for name in slices for i in range(size)[slices[name]]]
    assert_rows(ordering.slice_rows(df, ["n"], slices), expected)
    with pytest.raises(ValueError, match="no step"):
        ordering.slice_rows(df, ["n"], {"backwards": slice(30, 2, -4)})


@pytest.mark.parametrize("fraction", [0, 0.25, 0.5, 0.9, 1])
def test_exact_quantiles_match_numpy(skewed, fraction):
    expected = [
        (
            team,
            "score",
            len(scores),
            float(np.quantile(scores, fraction)) if scores else None,
        )
        for team, scores in {
            team: get_team_scores(team) for team, _ in SKEWED_ROWS
        }.items()
    ]
    assert_rows(exact_quantiles(skewed, ["score"], fraction, by=["team"]), expected)


def test_quantiles_interpolate_and_ignore_nan(spark):
    df = create_df(
        spark, "x double, y int", [(x, None) for x in (8, 1, float("nan"), 4, 2)]
    )
    assert_rows(exact_quantiles(df, ["x", "y"], 0.25), [("x", 4, 1.75), ("y", 0, None)])


def test_approximate_quantiles_stay_within_rank_error(spark):
    result = approximate_quantiles(
        spark.range(200_000), ["id"], 0.25, rank_error=0.01
    ).first()
    assert result.value_count == 200_000
    assert abs(result.quantile - 50_000) <= 2_000
