"""Language identification using a bit-sliced Bloom filter of character n-grams.

Each filter slot holds one bit per language. The bitwise AND of an n-gram's slots is therefore a
mask of all languages that contain it, and counting each bit over a text scores all languages at
once. A language with a higher fill ratio gets more hits by chance, so its expected false positives
are subtracted before the counts are compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.batches import (
    Batches,
    add_computed_columns,
    chunk_slices,
    map_partitions,
    to_python_strings,
)
from tierline.llm.columns import text_or_empty
from tierline.llm.words import hash_char_ngrams
from tierline.sources.scratch import materialize

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 4)
MAX_LANGUAGES = 512

_NUM_HASH_PROBES = 2
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True, eq=False)
class LanguageFilter:
    """Bit-sliced Bloom filter in which bit ``i % 8`` of ``planes[i // 8]`` is ``languages[i]``.

    Languages are sorted by training data size, descending.
    """

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, texts: Sequence[str]) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that occur in each language."""
        mask_counts = np.zeros((len(self.planes), len(texts) * 256))
        for ngrams, rows in hash_char_ngrams(texts, self.orders):
            slots, row_offsets = _slots(ngrams, self.planes.shape[1]), rows << 8
            for plane, plane_counts in zip(self.planes, mask_counts):
                masks = np.bitwise_and.reduce([plane.take(probe) for probe in slots])
                plane_counts += np.bincount(
                    row_offsets + masks, minlength=len(plane_counts)
                )
        mask_counts = mask_counts.reshape(len(self.planes), len(texts), 256)
        hits = np.hstack(mask_counts @ _BYTE_TO_BITS)[:, : len(self.languages)]
        hit_rates = hits / np.maximum(mask_counts[0].sum(1, keepdims=True), 1)
        fp_rates = self.false_positive_rates
        return np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1)


def fit(
    docs: DataFrame,
    orders: Sequence[int] = NGRAM_ORDERS,
    slot_bits: int = 20,
    min_rate: float = 2e-6,
    min_relative_rate: float = 0.25,
) -> LanguageFilter:
    """Build the filter from the full ``text`` of every row with a non-null ``lang``.

    An n-gram is added to a language if its frequency there meets two thresholds: ``min_rate``,
    which bounds the fill ratio, and ``min_relative_rate`` times its highest frequency in any
    language, which excludes foreign quotations and boilerplate. The filter uses ``2 ** slot_bits``
    bytes per eight languages, regardless of corpus size.
    """
    counts = materialize(_count_ngrams(docs, tuple(orders)))
    sizes = counts.groupBy("lang").agg(F.sum("count").alias("size"))
    sizes = dict(
        sizes.orderBy(F.desc("size"), "lang").limit(MAX_LANGUAGES + 1).collect()
    )
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    planes = np.zeros((max(1, -(-len(sizes) // 8)), 2**slot_bits), np.uint8)
    if sizes:
        lang_idx = (F.array_position(F.lit(list(sizes)), F.col("lang")) - 1).cast("int")
        rate = F.col("count") / F.get(F.lit(list(map(float, sizes.values()))), lang_idx)
        probes = (
            F.shiftrightunsigned("gram", 32 * probe)
            for probe in range(_NUM_HASH_PROBES)
        )
        slot_masks = (
            counts.select("gram", lang_idx.alias("number"), rate.alias("rate"))
            .filter(F.col("rate") >= min_rate)
            .withColumn("highest", F.max("rate").over(Window.partitionBy("gram")))
            .filter(F.col("rate") >= min_relative_rate * F.col("highest"))
            .withColumn("probe", F.explode(F.array(*probes)))
            .groupBy(
                F.shiftright("number", 3), F.col("probe").bitwiseAND(2**slot_bits - 1)
            )
            .agg(F.bit_or(F.expr("shiftleft(1, number % 8)")))
        )
        plane, slot, mask = (
            column.to_numpy() for column in slot_masks.toArrow().columns
        )
        planes[plane, slot] = mask
    bit_counts = np.concatenate(
        [np.bincount(plane, minlength=256) @ _BYTE_TO_BITS for plane in planes]
    )
    fp_rates = (bit_counts[: len(sizes)] / 2**slot_bits) ** _NUM_HASH_PROBES
    return LanguageFilter(tuple(sizes), tuple(orders), planes, fp_rates)


def identify_language(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Add ``lang_pred`` and ``score``, that language's n-gram hit rate over the full ``text``.

    Text that is null or has no letters gets ``und`` with score 0, as does all text if the model has
    no languages. Ties, including zero hits, go to the language with the most training data.

    Duplicate rows get identical results, and empty input returns empty output. Other columns are
    preserved, including nulls, unless an output column has the same name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(values: pa.Array) -> list[Sequence]:
        texts = to_python_strings(values)
        languages = broadcast_model.value.languages
        if not languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        scores = broadcast_model.value.shares(texts)
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        best_idx = np.where(has_letter, scores.argmax(1), len(languages))
        return [
            pa.array([*languages, UNDETERMINED]).take(best_idx),
            scores.max(1) * has_letter,
        ]

    output_schema = {"lang_pred": "string", "score": "double"}
    return add_computed_columns(
        docs, text_or_empty("text"), output_schema, predict_batch
    )


def _slots(ngrams: np.ndarray, num_slots: int) -> list[np.ndarray]:
    return [
        ((ngrams >> 32 * probe) & (num_slots - 1)).view(np.int64)
        for probe in range(_NUM_HASH_PROBES)
    ]


def _count_ngrams(docs: DataFrame, orders: Sequence[int]) -> DataFrame:
    """Count each n-gram per language, pre-aggregating every batch in the Python worker."""

    def count_partition(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                chunk_counts = [
                    np.unique(ngrams, return_counts=True)
                    for chunk in chunk_slices(texts)
                    for ngrams, _ in hash_char_ngrams(
                        to_python_strings(texts[chunk]), orders
                    )
                ]
                table = pa.table(
                    list(map(pa.chunked_array, zip(*chunk_counts))), ["gram", "count"]
                )
                totals = table.group_by("gram", use_threads=False).aggregate(
                    [("count", "sum")]
                )
                ngrams, counts = (
                    totals[name].to_numpy() for name in ("gram", "count_sum")
                )
                yield pa.repeat(language, len(ngrams)), ngrams.view(np.int64), counts

    labelled_df = docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    output_schema = {"lang": "string", "gram": "bigint", "count": "bigint"}
    partial_counts = map_partitions(labelled_df, output_schema, count_partition)
    return partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
