from unittest.mock import Mock

import pytest

from tierline.steps import map_concurrently, run_concurrently, run_with_retries


def test_map_concurrently_preserves_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "nightly")
    try:
        results = map_concurrently(
            spark, lambda n: (n, sc.getLocalProperty("owner")), range(20)
        )
    finally:
        sc.setLocalProperty("owner", None)
    assert results == [(n, "nightly") for n in range(20)]


def test_failed_step_does_not_stop_other_steps(spark):
    other_step = Mock()
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, other_step)
    other_step.assert_called_once()


def test_retries_are_limited():
    flaky_step = Mock(side_effect=[OSError, OSError, "done"])
    assert run_with_retries("flaky", flaky_step, retries=2, delay=0) == "done"

    failing_step = Mock(side_effect=OSError)
    with pytest.raises(OSError):
        run_with_retries("broken", failing_step, retries=2, delay=0)
    assert failing_step.call_count == 3
