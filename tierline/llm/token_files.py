"""Token ids stored as ORC files in document order.

A dataset is a directory containing ``shards`` (one ORC file per document id range) and
``manifest`` (one row per shard). ORC stores the ids and their counts with integer run-length
encoding, in stripes that can be read in parallel. Each stripe has a row index with min/max ids
and a Bloom filter per row group, so a lookup by ``doc_id`` decodes at most one row group.
The manifest is written last, so any readable dataset is complete.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.batches import (
    Batches,
    add_computed_columns,
    chunk_slices,
    map_partitions,
)
from tierline.llm.columns import text_or_empty
from tierline.llm.tokenizing import ENCODING_CHUNK_SIZE, Vocabulary
from tierline.llm.words import offsets
from tierline.sources.columns import to_ddl

SHARD_COLUMNS = {
    "doc_id": "bigint",
    "shard": "int",
    "start_in_shard": "bigint",
    "n_tokens": "bigint",
    "token_ids": "array<int>",
}
MANIFEST_COLUMNS = {
    "shard": "int",
    "first_doc_id": "bigint",
    "last_doc_id": "bigint",
    "documents": "bigint",
    "tokens": "bigint",
    "shard_start": "bigint",
}


@dataclass(frozen=True)
class ShardLayout:
    """ORC layout settings that control split size and data skipping granularity."""

    stripe_bytes: int = 16 * 1024**2
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        """Return the options for Spark's ORC writer."""
        return {
            "compression": self.compression,
            "orc.write.format": "0.12",  # This format version uses RLE v2.
            "orc.encoding.strategy": "SPEED",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": 1000,
            "orc.create.index": "true",
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int | None = None,
    layout: ShardLayout = ShardLayout(),
) -> None:
    """Encode the full ``text``, append ``end_id`` and write a new dataset sorted by ``doc_id``.

    Null text is treated as empty. Every row is written: null ids sort first, and rows with the
    same id are ordered by text hash. Other columns are ignored, and empty input gives an empty
    dataset. The shuffle runs before encoding because texts are smaller than their token ids.
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(vocabulary.encoder())

    def encode_shard(batches: Batches) -> Iterator[tuple]:
        shard_id = TaskContext.get().partitionId()
        token_offset = 0
        for batch in batches:
            for chunk in chunk_slices(batch["text"], ENCODING_CHUNK_SIZE):
                ids = _append_eos(encoder.value(batch["text"][chunk]), end_id)
                bounds = token_offset + offsets(pc.list_value_length(ids).to_numpy())
                token_offset = bounds[-1]
                shard_ids = np.full(len(ids), shard_id, np.int32)
                yield batch["doc_id"][chunk], shard_ids, bounds[:-1], np.diff(
                    bounds
                ), ids

    sort_keys = ["doc_id", F.xxhash64("text")]
    # The input partition id is the last range key, so heavily duplicated rows can span shards.
    sorted_docs = (
        docs.select(F.col("doc_id").cast("bigint"), text_or_empty("text").alias("text"))
        .withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
    )
    shards = map_partitions(sorted_docs, SHARD_COLUMNS, encode_shard)
    shards.write.options(**layout.options()).orc(f"{path}/shards")
    _describe_shards(spark, path).coalesce(1).write.orc(f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return each shard's document id range, size and global token offset."""
    return spark.read.schema(to_ddl(MANIFEST_COLUMNS)).orc(f"{path}/manifest")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    Filters on ``doc_id`` are pushed down to the ORC statistics, row indexes and Bloom filters.
    """
    shard_starts = F.broadcast(
        read_manifest(spark, path).select("shard", "shard_start")
    )
    start = (F.col("shard_start") + F.col("start_in_shard")).alias("start")
    joined = _read_shards(spark, path).join(shard_starts, "shard")
    return joined.select("doc_id", start, "n_tokens", "token_ids")


def add_checksums(tokens: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, the CRC-32 of ``token_ids`` as little-endian unsigned 32-bit integers."""

    def compute_checksums(id_lists: pa.Array) -> list[list[int]]:
        ids = id_lists.flatten().to_numpy().astype("<u4")
        bounds = offsets(pc.list_value_length(id_lists).to_numpy())
        return [[zlib.crc32(ids[start:end]) for start, end in pairwise(bounds)]]

    ids = F.coalesce("token_ids", F.array())
    return add_computed_columns(
        tokens, ids, {"ids_crc32": "bigint"}, compute_checksums, 2**20
    )


def _append_eos(id_lists: pa.Array, end_id: int | None) -> pa.Array:
    if end_id is None:
        return id_lists
    counts = pc.list_value_length(id_lists).to_numpy()
    ids = np.insert(id_lists.flatten().to_numpy(), np.cumsum(counts), end_id)
    return pa.ListArray.from_arrays(offsets(counts + 1), ids)


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(to_ddl(SHARD_COLUMNS)).orc(f"{path}/shards")


def _describe_shards(spark: SparkSession, path: str) -> DataFrame:
    """Compute shard statistics without reading token ids, one row per non-empty write task."""
    aggregations = (
        F.min("doc_id"),
        F.max("doc_id"),
        F.count("*"),
        F.sum("n_tokens").alias("tokens"),
    )
    stats = (
        _read_shards(spark, path)
        .groupBy("shard")
        .agg(*aggregations)
        .toArrow()
        .sort_by("shard")
    )
    shard_starts = pa.array(offsets(stats["tokens"].to_numpy())[:-1])
    return spark.createDataFrame(stats.append_column("start", shard_starts)).toDF(
        *MANIFEST_COLUMNS
    )
