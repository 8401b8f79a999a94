"""Helpers for running job steps concurrently or with retries."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_STEPS = 8

logger = logging.getLogger(__name__)


def map_concurrently(
    spark: SparkSession, step: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``step`` to the items concurrently, so independent Spark jobs share the cluster.

    All steps finish before the first failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(step), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)


def run_with_retries(
    name: str, step: Callable[[], Result], retries: int, delay: float
) -> Result:
    """Run an idempotent step, retrying up to ``retries`` times, ``delay`` seconds apart."""
    for attempt in range(1, retries + 1):
        try:
            return step()
        except Exception:
            logger.exception(
                "%s failed on attempt %d of %d", name, attempt, retries + 1
            )
            time.sleep(delay)
    return step()
