"""Tests for the passing and failing cases of each data quality check."""

import pytest

from tests.support.building import create_df
from tests.support.comparing import assert_rows
from tierline.operators import checks, profiling


@pytest.fixture
def keyed(spark):
    rows = [
        (1, "a", "x"),
        (1, "a", "x"),
        (1, "a", "y"),
        (1, None, "x"),
        (2, "a", "😀😀 "),
    ]
    return create_df(spark, "day int, key string, text string", rows)


def test_every_check_is_reported_for_every_group(spark, keyed):
    tables = {"keyed": keyed, "other": create_df(spark, "day int", [(3,)])}
    quality_checks = [
        checks.min_rows("keyed", 2),
        checks.no_null_keys("keyed", "key"),
        checks.min_rows("other"),
    ]
    report = checks.run_checks(tables, quality_checks, by=["day"])
    assert_rows(
        report.filter("passed").drop("passed"),
        [
            (1, "keyed", "min_rows", 4),
            (2, "keyed", "null_keys", 0),
            (3, "keyed", "null_keys", 0),
            (3, "other", "min_rows", 1),
        ],
    )
    with pytest.raises(checks.QualityError, match="null_keys") as exc_info:
        checks.enforce_checks(report)
    assert exc_info.value.report.count() == 9
    assert (
        checks.enforce_checks(checks.run_checks(tables, quality_checks[:1])).count()
        == 1
    )


def test_detects_duplicate_null_and_orphan_keys(spark, keyed):
    assert_rows(
        checks.find_key_violations(keyed, "key", by=["day"]),
        [(1, "a", 3), (1, None, 1)],
    )
    assert_rows(checks.audit_key(keyed, "key"), [("a", 4, 3), (None, 1, 1)])
    dimension = create_df(
        spark, "day int, key string", [(2, "a"), (2, "a"), (1, "A"), (1, None)]
    )
    assert_rows(
        checks.find_orphan_keys(keyed, dimension, "key", by=["day"]), [(1, "a", 3)]
    )
    assert_rows(checks.find_orphan_keys(keyed, dimension, "key"), [])


def test_length_check_counts_code_points_and_spaces(keyed):
    assert_rows(checks.find_oversize_values(keyed, {"text": 3, "key": 1}), [])
    assert_rows(
        checks.find_oversize_values(keyed, {"text": 2, "elsewhere": 0}),
        [("text", 1, 3)],
    )


def test_profile_treats_nan_as_missing(spark):
    df = create_df(spark, "id int, x double", [(1, float("nan")), (2, None), (3, 2.0)])
    assert_rows(
        profiling.profile(df, categories=["x"], ranges=["x"], row_id="id"),
        [
            ("rows", None, None, 3.0),
            ("columns", None, None, 2.0),
            ("duplicate_rows", None, None, 1.0),
            ("missing", "id", None, 0.0),
            ("missing", "x", None, 2.0),
            ("frequency", "x", "2.0", 1.0),
            ("min", "x", None, 2.0),
            ("max", "x", None, 2.0),
        ],
    )
    assert_rows(profiling.null_mask(df, "id"), [(1, True), (2, True), (3, False)])
    assert_rows(profiling.column_types(df), [("id", "int"), ("x", "double")])
