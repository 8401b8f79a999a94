"""Tests for deduplication, imputation and lookup joins."""

import random

import pandas as pd
import pytest

from tests.support.building import create_df
from tests.support.comparing import assert_rows
from tests.support.plans import physical_plan
from tierline.operators.dedup import get_latest_per_key
from tierline.operators.imputation import impute_by_group, impute_with_mode
from tierline.operators.joins import join_per_key, null_safe_join
from tierline.sources import scratch


def test_keeps_entire_latest_row_and_breaks_ties_by_content(spark):
    rows = [
        ("k", "old", 1),
        ("k", None, 2),
        ("k", "b", 2),
        (None, "x", None),
        (None, None, 0),
    ]
    for input_rows in (rows, rows[::-1]):
        versions_df = create_df(spark, "key string, text string, at int", input_rows)
        latest_df = get_latest_per_key(versions_df, ["key"], ["at"], with_copies=True)
        assert_rows(latest_df, [("k", "b", 2, 3), (None, None, 0, 2)])


def test_group_imputation_matches_pandas(spark, many_partitions):
    rng = random.Random(5)

    def generate_value():
        return rng.choice([None, rng.random(), float(rng.randrange(9))])

    rows = [
        (i, rng.choice([1, 1, 2, 3]), generate_value(), generate_value())
        for i in range(300)
    ]
    expected = pd.DataFrame(rows, columns=["id", "grade", "a", "b"])
    expected["a"] = expected.a.fillna(expected.groupby("grade").a.transform("median"))
    expected["b"] = expected.b.fillna(expected.groupby("grade").b.transform("mean"))
    df = create_df(spark, "id int, grade int, a double, b double", rows)
    imputed_df = impute_by_group(df, "grade", medians=["a"], means=["b"])
    assert_rows(imputed_df, expected.itertuples(index=False))


@pytest.mark.parametrize("exact, middle", [(True, 1.5), (False, 1.0)])
def test_imputation_skips_rows_without_group_or_statistic(spark, exact, middle):
    unchanged = [(1, 1.0), (1, 2.0), (2, None), (None, 5.0), (None, None)]
    df = create_df(spark, "grade int, a double", [*unchanged, (1, None)])
    imputed_df = impute_by_group(df, "grade", medians=["a"], exact=exact)
    assert_rows(imputed_df, [*unchanged, (1, middle)])


@pytest.mark.parametrize(
    "codes, fill", [(["b", "a"], "a"), (["b", "a", "b"], "b"), ([None], None)], ids=str
)
def test_imputes_nulls_with_mode(spark, codes, fill):
    df = create_df(spark, "code string", [(code,) for code in [*codes, None, None]])
    assert_rows(
        impute_with_mode(df, "code"), [(code,) for code in [*codes, fill, fill]]
    )


@pytest.mark.parametrize("limit", ["BROADCAST_MAX_ROWS", "BROADCAST_MAX_BYTES"])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, configure, monkeypatch, limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = create_df(spark, "n int, key string", [(1, "a"), (2, "unknown"), (3, None)])
    lookup_df = create_df(
        spark, "key string, label string", [("a", "A"), (None, "none")]
    )

    broadcast_join_df = join_per_key(df, lookup_df, ["key"])
    monkeypatch.setattr(scratch, limit, 1)
    shuffle_join_df = join_per_key(df, lookup_df, ["key"])

    assert "Broadcast" in physical_plan(broadcast_join_df)
    assert "Broadcast" not in physical_plan(shuffle_join_df)
    for joined_df in (broadcast_join_df, shuffle_join_df):
        assert_rows(joined_df, [(1, "a", "A"), (2, "unknown", None), (3, None, None)])
    assert_rows(
        null_safe_join(df, lookup_df, ["key"]), [(1, "a", "A"), (3, None, "none")]
    )
