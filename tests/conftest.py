"""Shared fixtures for the Spark session, input directories and an empty data lake."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession
from tierline import Lake, build_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so test in one that observes DST.
        "spark.sql.session.timeZone": "America/New_York",
        # Overhead dominates tiny jobs: use few tasks, no checksum files and fast JIT compilation.
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    # Retry failed tasks once to mimic cluster behavior.
    session = build_session("tierline tests", "local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"), catalog_prefix=None)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable AQE coalescing to keep all shuffle partitions, as a large dataset would."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
