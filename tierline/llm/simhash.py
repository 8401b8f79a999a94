"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, some
segment differs in at most one bit. They therefore match on that segment, or on its variant with
a wildcard at that bit (Zhang et al. 2013). An equi-join on these signatures finds every matching
pair, and a Hamming distance check verifies each candidate.

Fingerprints are deduplicated first. Those that share a segment are grouped into blocks of
bounded size, which splits a skewed signature into many small units of work. Each task reduces
the edges it finds to star graphs instead of emitting the full edge list.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tierline.llm.batches import (
    Batches,
    add_computed_columns,
    map_partitions,
    slice_by_weight,
)
from tierline.llm.columns import text_or_empty
from tierline.llm.components import STAR_COLUMNS, Edges, local_stars, merge_stars
from tierline.llm.words import offsets, group_indices
from tierline.operators.joins import join_lookup, salted_join
from tierline.sources.scratch import Lookup, materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_SIZE = 256

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SEGMENT_COLUMNS = ("low", "width", "value")
_COMPARISON_BATCH_SIZE = 2**18


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the 64-bit ``fingerprint`` of the full ``text`` as a signed integer.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set
    in more than half of the shingles' XXH64 hashes, counting duplicates, so a tie gives 0. Text
    shorter than a shingle counts as one shingle. Null or blank text gets fingerprint 0.
    """

    def compute_fingerprint(text: bytes) -> bytes:
        words = text.lower().split()
        shifted = (words[start:] for start in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(0, np.int32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def fingerprint_batch(texts: pa.Array) -> list[np.ndarray]:
        fingerprints = map(
            compute_fingerprint, texts.cast(pa.large_binary()).to_pylist()
        )
        return [np.frombuffer(b"".join(fingerprints), np.int64)]

    return add_computed_columns(
        docs, text_or_empty("text"), {"fingerprint": "bigint"}, fingerprint_batch, 2**21
    )


def find_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``root`` and ``component_id`` per row.

    Fingerprints within Hamming distance ``max_distance`` are connected; fingerprint 0 is not
    special-cased. Each connected component is a group: ``root`` is one of its fingerprints and
    ``component_id`` is its minimum ``doc_id``, null only if all ids are null. Duplicate rows are
    preserved, other columns are ignored, and empty input gives empty output.
    """
    hashed_docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    fingerprints = materialize(
        add_fingerprints(hashed_docs, shingle_words).drop("text")
    )
    joined = salted_join(
        fingerprints, cluster_fingerprints(fingerprints, max_distance), ["fingerprint"]
    )
    clustered = materialize(
        joined.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    component_ids = clustered.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    result = salted_join(clustered, component_ids, ["root"])
    return result.select(*fingerprints.columns, "root", "component_id")


def deduplicate(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_groups`, preserving all columns.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties on id and text are
    broken by a hash of the full row.
    """
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    groups = find_groups(docs, shingle_words, max_distance).groupBy("root")
    canonical_keys = groups.agg(F.min(sort_key).alias("first")).select(
        F.struct("first.doc_id", "first.text_hash").alias("identity")
    )
    join_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    keyed_docs = docs.select(join_key.alias("identity"), F.struct("*").alias("row"))
    # Spark also drops duplicates before the shuffle, and the join reuses that shuffle.
    window = Window.partitionBy("identity").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    unique_docs = keyed_docs.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") == 1
    )
    return unique_docs.join(canonical_keys.hint("shuffle_hash"), "identity").select(
        "row.*"
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Map each ``fingerprint`` to its connected component's ``root``, omitting singletons."""
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(
            f"the distance lies between 0 and {_FINGERPRINT_BITS - 1} bits"
        )

    def build_stars(batches: Batches) -> Iterator[Edges]:
        return local_stars(
            edges
            for batch in batches
            for edges in _verify_candidate_pairs(batch, max_distance)
        )

    segments = _explode_segments(
        fingerprints.select("fingerprint").distinct(), max_distance // 2 + 1
    )
    block_counts = segments.groupBy(*_SEGMENT_COLUMNS).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    skewed_segments = Lookup.of(block_counts.filter(F.col("blocks") > 1))
    candidates = _join_on_signatures(
        _group_into_blocks(segments, skewed_segments),
        skewed_segments.rows,
        max_distance,
    )
    return merge_stars(map_partitions(candidates, STAR_COLUMNS, build_stars)).toDF(
        "fingerprint", "root"
    )


def _explode_segments(fingerprints: DataFrame, num_segments: int) -> DataFrame:
    """Explode each fingerprint into one row per segment, with its lowest bit, width and value."""
    bounds = [_FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1)]
    segments = [
        F.struct(
            F.lit(low).alias("low"),
            F.lit(high - low).alias("width"),
            F.shiftrightunsigned(
                F.shiftleft("fingerprint", _FINGERPRINT_BITS - high),
                _FINGERPRINT_BITS - high + low,
            ).alias("value"),
        )
        for low, high in zip(bounds, bounds[1:])
    ]
    return fingerprints.select("fingerprint", F.inline(F.array(*segments)))


def _group_into_blocks(segments: DataFrame, skewed_segments: Lookup) -> DataFrame:
    """Group fingerprints by segment, splitting skewed segments into multiple blocks."""
    block = F.pmod(F.xxhash64("fingerprint"), F.coalesce("blocks", F.lit(1))).alias(
        "block"
    )
    return materialize(
        join_lookup(segments, skewed_segments, _SEGMENT_COLUMNS)
        .groupBy(*_SEGMENT_COLUMNS, block)
        .agg(
            F.collect_list("fingerprint").alias("members"),
            F.bit_and("fingerprint").alias("ones"),
            F.bitwise_not(F.bit_or("fingerprint")).alias("zeros"),
        )
    )


def _with_signatures(segments: DataFrame, bit_value: int) -> DataFrame:
    """Emit an exact signature (wildcard -1) and one variant per bit equal to ``bit_value``."""
    wildcard = F.col("wildcard")
    masked = F.when(wildcard < 0, F.col("value")).otherwise(
        F.expr("value & ~(1L << wildcard)")
    )
    return (
        segments.withColumn(
            "wildcard", F.explode(F.sequence(F.lit(-1), F.col("width") - 1))
        )
        .filter(
            F.when(wildcard < 0, True).otherwise(
                F.getbit("value", wildcard) == bit_value
            )
        )
        .withColumn("signature", F.xxhash64("low", "wildcard", masked))
    )


def _join_on_signatures(
    blocks: DataFrame, skewed_segments: DataFrame, max_distance: int
) -> DataFrame:
    """Join blocks that match on a segment or on one of its single-wildcard variants.

    Two values that differ only at the wildcard have a 0 and a 1 there, so each variant goes to
    one side of the join. The join key is salted with the left block id and right blocks are
    replicated per left block, so a skewed signature is spread over as many keys as it has blocks.
    """
    payload_cols = ["members", "ones", "zeros"]
    left = _with_signatures(blocks, 0).select(
        F.xxhash64("signature", "block"), *payload_cols
    )
    left_block_counts = Lookup.of(
        _with_signatures(skewed_segments, 0).select("signature", "blocks")
    )
    # Blocks with the same segment value only need to be compared in one direction.
    last_block = F.when(F.col("wildcard") < 0, F.col("block")).otherwise(
        F.col("blocks") - 1
    )
    right = (
        join_lookup(_with_signatures(blocks, 1), left_block_counts, ["signature"])
        .withColumn(
            "partner", F.explode(F.sequence(F.lit(0), F.coalesce(last_block, F.lit(0))))
        )
        .select(F.xxhash64("signature", "partner"), *payload_cols)
    )
    # Lower bound on the Hamming distance of any cross-block pair; exact for singleton blocks.
    distance_lower_bound = F.bit_count(
        F.expr("ones & other_zeros | zeros & other_ones")
    )
    is_self_match = (F.size("members") == 1) & (F.col("members") == F.col("others"))
    return (
        left.toDF("key", *payload_cols)
        .join(right.toDF("key", "others", "other_ones", "other_zeros"), "key")
        .filter((distance_lower_bound <= max_distance) & ~is_self_match)
        .select("members", "others")
    )


def _verify_candidate_pairs(
    pairs: pa.RecordBatch, max_distance: int
) -> Iterator[Edges]:
    """Yield edges between distinct fingerprints within ``max_distance`` across each block pair."""
    left_members, right_members = (
        column.flatten().to_numpy() for column in pairs.columns
    )
    left_counts, right_counts = (
        pc.list_value_length(column).to_numpy() for column in pairs.columns
    )
    pair_indices = group_indices(left_counts)
    counts = right_counts[pair_indices]
    starts = offsets(right_counts)[pair_indices]
    for chunk in slice_by_weight(counts, _COMPARISON_BATCH_SIZE):
        left = np.repeat(left_members[chunk], counts[chunk])
        shifts = np.repeat(starts[chunk] - offsets(counts[chunk])[:-1], counts[chunk])
        right = right_members[shifts + np.arange(len(left))]
        distances = np.bitwise_count((left ^ right).view(np.uint64))
        is_match = (distances > 0) & (distances <= max_distance)
        yield left[is_match], right[is_match]
