"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

from tests.support.plans import physical_plan
from tierline.plans.education import cleaning
from tierline.plans.education import queries as education
from tierline.plans.pos import queries as pos
from tierline.plans.retail import gold, silver
from tierline.plans.retail import queries as retail
from tierline.plans.taxi import queries as taxi


def get_plan_operators(df):
    """Return the physical plan's operator names, from the scans upwards."""
    return re.findall(r"^\(\d+\) (\w+)", physical_plan(df), re.MULTILINE)


def test_sales_are_aggregated_before_shuffles_and_join(spark, sample_dir):
    sales_df = silver.get_valid_sales(retail.read_sales(spark, sample_dir))
    operators = get_plan_operators(
        gold.STORE_REVENUE.compute(sales_df, retail.read_stores(spark, sample_dir))
    )
    shuffle_indices = [
        index for index, operator in enumerate(operators) if operator == "Exchange"
    ]
    assert len(shuffle_indices) == 2
    assert all(operators[index - 1].endswith("Aggregate") for index in shuffle_indices)
    assert operators.index("BroadcastHashJoin") > max(shuffle_indices)


def test_cleaning_avoids_shuffles_and_python_udfs(spark, sample_dir):
    operators = get_plan_operators(
        cleaning.clean(education.read_records(spark, sample_dir))
    )
    assert "Exchange" not in operators
    assert not any("Python" in operator for operator in operators)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = physical_plan(pos.date_range_total(spark, sample_dir))
    assert "GreaterThanOrEqual(sale_date,2025-10-10)" in plan
    assert "ReadSchema: struct<sale_date:string,total:decimal(12,2)>" in plan


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    assert "TakeOrderedAndProject" in get_plan_operators(
        pos.top_products(spark, sample_dir)
    )
    operators = get_plan_operators(taxi.weekly_top_rides(spark, sample_dir))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_outlier_ranking_does_not_shuffle_rides(spark, sample_dir):
    assert "Exchange" not in get_plan_operators(
        taxi.threshold_outliers(spark, sample_dir)
    )
