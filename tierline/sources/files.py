"""File listing, size and control file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from functools import lru_cache
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple[JavaClass, JavaObject]:
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that every reader resolves it to the same location."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def _glob_status(
    spark: SparkSession, folder: str, pattern: str
) -> Sequence[JavaObject]:
    file_system, hadoop_path = resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return file_system.globStatus(hadoop_path) or []


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under ``folder`` that match a glob pattern."""
    depth = pattern.count("/") + 1
    paths = (
        status.getPath().toString() for status in _glob_status(spark, folder, pattern)
    )
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def count(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the paths under ``folder`` that match a glob pattern, without fetching their names."""
    return len(_glob_status(spark, folder, pattern))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 control file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Atomically create a small UTF-8 control file using :func:`create_file`."""
    create_file(spark, folder, name, text.encode())


def create_file(spark: SparkSession, folder: str, name: str, content: bytes) -> None:
    """Atomically create a small file. Never overwrites an existing file."""
    with _open_atomic_writer(spark, folder, name) as stream:
        stream.write(content)


def concatenate_files(
    spark: SparkSession, folder: str, name: str, source_paths: Iterable[str]
) -> None:
    """Concatenate files one buffer at a time, with the same guarantees as :func:`create_file`."""
    with _open_atomic_writer(spark, folder, name) as stream:
        for source_path in source_paths:
            file_system, hadoop_path = resolve_hadoop_path(spark, source_path)
            with closing(file_system.open(hadoop_path)) as source:
                source.transferTo(stream)


@contextmanager
def _open_atomic_writer(
    spark: SparkSession, folder: str, name: str
) -> Iterator[JavaObject]:
    file_system, temp_path = resolve_hadoop_path(
        spark, f"{folder}/_{uuid4().hex}.draft"
    )
    _, target_path = resolve_hadoop_path(spark, f"{folder}/{name}")
    with closing(file_system.create(temp_path, False)) as stream:
        yield stream
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(f"{folder}/{name} was written by another run")
