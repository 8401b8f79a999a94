"""Latent semantic analysis (LSA) of passages: TF-IDF reduced by a distributed randomised SVD.

A passage is a sliding window of words, two strides long, so passages overlap by half. The
passage-term matrix is never materialised. In each pass, every task multiplies its rows by a
tall-and-skinny basis of shape (terms, dimensions) (Halko, Martinsson and Tropp 2011). Only that
basis is collected to the driver, and its size does not depend on the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.batches import (
    Batches,
    add_computed_columns,
    chunk_slices,
    map_partitions,
    to_python_strings,
)
from tierline.llm.columns import text_or_empty
from tierline.llm.words import TokenizedTexts, offsets, group_indices

Basis = Callable[[], np.ndarray]

NUM_TERMS = 2**15

# The largest singular value that the overlapping passages of a single text can produce.
_SINGLE_TEXT_SINGULAR_VALUE = 2**0.5
_OVERSAMPLING = 16
_TERMS_PER_BAND = 256
_STRIDE_BATCH_SIZE = 1024
_VECTOR_BATCH_SIZE = 1024
# Updates are batched so that each term's row is written once per this many passages.
_PASSAGES_PER_UPDATE = 16 * _STRIDE_BATCH_SIZE
_BAND_COLUMNS = {"band": "int", "values": "binary"}


class Passages:
    """The overlapping passages of a batch of texts. Any text with a word has at least one.

    Passage ``i`` belongs to text ``text[i]`` and starts at word offset ``start[i]``, which is
    index ``position[i]`` in ``hashes``.
    """

    def __init__(self, words: TokenizedTexts | _StoredWords, stride: int) -> None:
        self.hashes = words.hashes()
        stride_counts = np.where(
            words.counts > 0, np.maximum(-(-words.counts // stride), 2), 0
        )
        stride_offsets = offsets(stride_counts)
        # Pad strides with term 0, which no word maps to and which has zero weight.
        terms = np.zeros(stride_offsets[-1] * stride, np.int64)
        shifts = np.repeat(
            stride_offsets[:-1] * stride - words.bounds[:-1], words.counts
        )
        terms[shifts + np.arange(len(shifts))] = hashes_to_terms(self.hashes)
        self._strides = terms.reshape(-1, stride)
        stride_to_text = group_indices(stride_counts)
        self._first = np.flatnonzero(stride_to_text[:-1] == stride_to_text[1:])
        self.text = stride_to_text[self._first]
        self.start = (self._first - stride_offsets[self.text]) * stride
        self.position = words.bounds[self.text] + self.start

    def terms(self) -> np.ndarray:
        """Return one row of term ids per passage."""
        return np.hstack([self._strides[self._first], self._strides[self._first + 1]])

    def sums(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Sum each passage's term vectors, yielding batches of (first passage index, sums)."""
        for offset in range(0, len(self._first), _STRIDE_BATCH_SIZE):
            first_strides = self._first[offset : offset + _STRIDE_BATCH_SIZE]
            columns = self._strides[first_strides[0] : first_strides[-1] + 2].T
            stride_sums = vectors.take(columns[0], axis=0)
            for column in columns[1:]:
                stride_sums += vectors.take(column, axis=0)
            yield offset, (stride_sums[:-1] + stride_sums[1:]).take(
                first_strides - first_strides[0], axis=0
            )

    def add_to_terms(
        self, batches: Iterable[tuple[int, np.ndarray]], total: np.ndarray
    ) -> None:
        """Add passage vectors, batched as in ``sums``, to their terms' rows in ``total``."""
        for update_index, update_batches in groupby(
            batches, lambda batch: batch[0] // _PASSAGES_PER_UPDATE
        ):
            first_strides = self._first[update_index * _PASSAGES_PER_UPDATE :][
                :_PASSAGES_PER_UPDATE
            ]
            strides = self._strides[first_strides[0] : first_strides[-1] + 2]
            stride_sums = np.zeros((len(strides), total.shape[1]), total.dtype)
            for offset, vectors in update_batches:
                rows = self._first[offset : offset + len(vectors)] - first_strides[0]
                stride_sums[rows + 1] = vectors
                stride_sums[rows] += vectors
            _scatter(stride_sums, strides, total)

    def squared_lengths(self, weights: np.ndarray) -> np.ndarray:
        """Return the squared L2 norm of each passage's vector of weighted term counts."""
        strides = self._strides.T.astype(np.uint16, order="C")
        terms = np.vstack([strides[:, :-1], strides[:, 1:]])
        # n**2 is the sum of the first n odd numbers, so each occurrence adds the next odd number.
        prior_counts = np.zeros(terms.shape, np.min_scalar_type(2 * len(terms)))
        for lag in range(1, len(terms)):
            prior_counts[lag:] += (terms[lag:] == terms[:-lag]).view(np.uint8)
        squared_weights = weights.take(strides) ** 2
        left, right = np.split(2 * prior_counts + 1, 2)
        return (
            (squared_weights[:, :-1] * left + squared_weights[:, 1:] * right)
            .sum(0)
            .take(self._first)
        )


@dataclass(frozen=True, eq=False)
class LatentSpace:
    """A fitted LSA model: IDF-weighted right singular vectors and the passage stride in words.

    Components shared by many texts, such as a language's common words, are divided by their
    singular values, as they would otherwise make all passages look similar.
    """

    term_vectors: np.ndarray
    singular_values: np.ndarray
    stride: int
    idf: np.ndarray

    def frequencies(self, hashes: np.ndarray) -> np.ndarray:
        """Estimate each word's relative frequency in the corpus."""
        return np.exp(1 - self.idf[hashes_to_terms(hashes)]) / (2 * self.stride)

    def embed(self, passages: Passages) -> Iterator[tuple[int, np.ndarray]]:
        """Yield batches of (first passage index, L2-normalised embeddings)."""
        for offset, sums in passages.sums(self.term_vectors):
            norms = np.sqrt(np.einsum("ij,ij->i", sums, sums))
            yield offset, sums / np.maximum(norms, 1e-20)[:, None]


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to term ids in the range ``[1, NUM_TERMS)``."""
    return np.maximum((hashes & (NUM_TERMS - 1)).view(np.int64), 1)


def encode_terms(texts_df: DataFrame) -> DataFrame:
    """Replace ``text``, if present, with ``terms``: a packed two-byte term id for each word.

    Persisting the result avoids tokenising and hashing again on every pass of a fit.
    """

    def encode_chunk(chunk: pa.Array) -> list[list[bytes]]:
        words = TokenizedTexts(to_python_strings(chunk))
        packed = hashes_to_terms(words.hashes()).astype("<u2").tobytes()
        return [
            [packed[start:end] for start, end in pairwise((2 * words.bounds).tolist())]
        ]

    if "text" not in texts_df.columns and "terms" in texts_df.columns:
        return texts_df
    return add_computed_columns(
        texts_df, text_or_empty("text"), {"terms": "binary"}, encode_chunk
    ).drop("text")


def compute_idf(docs_df: DataFrame, stride: int) -> np.ndarray:
    """Return each term's smoothed IDF over all passages in the ``text`` or ``terms`` column."""

    def count_passages_per_term(batches: Batches) -> Iterator[tuple]:
        counts = np.zeros(NUM_TERMS, np.int64)
        for passages, _ in _iter_passages(batches, stride):
            terms = np.sort(passages.terms().astype(np.int32), axis=1)
            terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = 0
            counts[1:] += np.bincount(terms.ravel(), minlength=NUM_TERMS)[1:]
            counts[0] += len(terms)
        yield np.flatnonzero(counts), counts[counts > 0]

    terms_df = encode_terms(docs_df).select("terms")
    partial_counts_df = map_partitions(
        terms_df, {"term": "bigint", "count": "bigint"}, count_passages_per_term
    )
    terms, counts = partial_counts_df.groupBy("term").sum("count").toArrow().columns
    doc_freq = np.zeros(NUM_TERMS)
    doc_freq[terms.to_numpy()] = counts.to_numpy()
    idf = 1 + np.log((1 + doc_freq[0]) / (1 + doc_freq))
    idf[0] = 0
    return idf.astype(np.float32)


def fit(
    texts_df: DataFrame,
    idf: np.ndarray,
    stride: int,
    dimensions: int,
    power_iterations: int = 1,
    seed: int = 0,
) -> LatentSpace:
    """Fit an SVD to the TF-IDF passages of ``text`` or ``terms``, scaled to L2 norm ``weight``."""
    weighted_df = encode_terms(texts_df).select("terms", F.col("weight").cast("double"))
    matrix = _PassageMatrix(weighted_df, idf, stride)
    shape = NUM_TERMS, dimensions + _OVERSAMPLING
    sc, basis, broadcast_basis = (
        texts_df.sparkSession.sparkContext,
        np.zeros(shape, np.float32),
        None,
    )

    def get_basis() -> np.ndarray:
        """Return the current basis. Executors generate the initial one locally from the seed."""
        sample_normal = np.random.default_rng(seed).standard_normal
        return (
            sample_normal(shape, np.float32)
            if broadcast_basis is None
            else broadcast_basis.value
        )

    for _ in range(max(power_iterations, 1)):
        matrix.apply_gram(get_basis, out=basis)
        _orthonormalise(basis)
        broadcast_basis = sc.broadcast(basis)
    eigenvalues, eigenvectors = np.linalg.eigh(
        matrix.projected_gram(get_basis, shape[1])
    )
    broadcast_basis.destroy()
    top_indices = np.argsort(-eigenvalues)[:dimensions]
    singular_values = np.sqrt(np.maximum(eigenvalues[top_indices], 0))
    scaled = eigenvectors[:, top_indices] / np.maximum(
        singular_values, _SINGLE_TEXT_SINGULAR_VALUE
    )
    vectors = basis @ scaled.astype(np.float32)
    vectors *= idf[:, None]
    return LatentSpace(vectors, singular_values, stride, idf)


@dataclass(frozen=True, eq=False)
class _PassageMatrix:
    """The weighted TF-IDF passage matrix ``A``, computed one batch of rows at a time."""

    texts: DataFrame
    idf: np.ndarray
    stride: int

    def apply_gram(self, basis: Basis, out: np.ndarray) -> None:
        """Store ``A.T @ A @ basis`` in ``out``."""
        self._accumulate(basis, _add_to_terms, out)
        out *= self.idf[:, None]

    def projected_gram(self, basis: Basis, width: int) -> np.ndarray:
        """Return the small Gram matrix ``(A @ basis).T @ (A @ basis)``."""
        gram = np.zeros((width, width), np.float32)
        self._accumulate(basis, _add_outer_products, gram)
        return gram

    def _accumulate(self, basis: Basis, add_fn: Callable, out: np.ndarray) -> None:
        """Aggregate projected passages per partition with ``add_fn``, then sum into ``out``."""
        idf = self.idf
        stride = self.stride
        shape = out.shape

        def compute_partial_sums(batches: Batches) -> Iterator[tuple]:
            total = np.zeros(shape, np.float32)
            vectors = idf[:, None] * basis()
            for passages, rows in _iter_passages(batches, stride):
                weights = rows["weight"].to_numpy()[passages.text]
                scales = (weights**2 / passages.squared_lengths(idf)).astype(np.float32)
                add_fn(total, passages, vectors, scales)
            for band, values in enumerate(_split_into_bands(total)):
                yield [band], [values.tobytes()]

        partial_sums_df = map_partitions(
            self.texts, _BAND_COLUMNS, compute_partial_sums
        ).repartition("band")
        band_sums = map_partitions(partial_sums_df, _BAND_COLUMNS, _sum_bands).collect()
        while band_sums:
            band, values = band_sums.pop()
            _split_into_bands(out)[band].flat = np.frombuffer(values, np.float32)


class _StoredWords:
    """Tokenised texts read from the ``terms`` column, with term ids in place of word hashes."""

    def __init__(self, terms: pa.Array) -> None:
        self._packed = terms.to_numpy(zero_copy_only=False)
        self.counts = np.array([len(packed) // 2 for packed in self._packed], np.int64)
        self.bounds = offsets(self.counts)

    def hashes(self) -> np.ndarray:
        return np.frombuffer(b"".join(self._packed), "<u2").astype(np.uint64)


def _iter_passages(
    batches: Batches, stride: int
) -> Iterator[tuple[Passages, pa.RecordBatch]]:
    for batch in batches:
        for chunk in chunk_slices(batch["terms"], 2 * stride * _PASSAGES_PER_UPDATE):
            yield Passages(_StoredWords(batch["terms"][chunk]), stride), batch[chunk]


def _sum_vectors(vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each row of indices in ``rows``, return the sum of the vectors at those indices."""
    if rows.shape[1] > _VECTOR_BATCH_SIZE:
        left, right = np.array_split(rows, 2, axis=1)
        return _sum_vectors(vectors, left) + _sum_vectors(vectors, right)
    block = vectors.take(rows.T, axis=0)
    return block.sum(0) if len(block) > 1 else block[0]


def _scatter(vectors: np.ndarray, terms: np.ndarray, total: np.ndarray) -> None:
    """Scatter-add each ``vectors[i]`` to the rows of ``total`` indexed by ``terms[i]``."""
    counts = np.bincount(terms.ravel())
    unique_terms = np.flatnonzero(counts)
    counts, targets = np.divmod(
        np.sort(counts[unique_terms] * NUM_TERMS + unique_terms), NUM_TERMS
    )
    ranks = np.empty(NUM_TERMS, np.uint16)
    ranks[targets] = np.arange(len(targets))
    sources = np.argsort(ranks.take(terms.ravel()), kind="stable") // terms.shape[1]
    bounds = offsets(counts)
    # Sum terms of equal frequency in cache-sized blocks, which is much faster than reduceat.
    block_start_flags = np.diff(counts, prepend=0) | np.diff(
        bounds[1:] // _VECTOR_BATCH_SIZE, prepend=0
    )
    for start, end in pairwise(
        [*np.flatnonzero(block_start_flags).tolist(), len(targets)]
    ):
        sums = _sum_vectors(
            vectors, sources[bounds[start] : bounds[end]].reshape(end - start, -1)
        )
        sums += total.take(targets[start:end], axis=0)
        total[targets[start:end]] = sums


def _split_into_bands(matrix: np.ndarray) -> list[np.ndarray]:
    return np.split(matrix, range(_TERMS_PER_BAND, len(matrix), _TERMS_PER_BAND))


def _orthonormalise(basis: np.ndarray) -> None:
    """Orthonormalise the columns in place, padding with zero columns if rank-deficient."""
    float64_bands = (band.astype(np.float64) for band in _split_into_bands(basis))
    eigenvalues, eigenvectors = np.linalg.eigh(
        sum(band.T @ band for band in float64_bands)
    )
    scales = np.where(
        eigenvalues > 1e-10 * eigenvalues.max(),
        np.maximum(eigenvalues, 1e-30) ** -0.5,
        0,
    )
    for band in _split_into_bands(basis):
        band[:] = band @ (eigenvectors * scales)


def _scaled_sums(
    passages: Passages, vectors: np.ndarray, scales: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    for offset, sums in passages.sums(vectors):
        sums *= scales[offset : offset + len(sums), None]
        yield offset, sums


def _add_to_terms(
    total: np.ndarray, passages: Passages, vectors: np.ndarray, scales: np.ndarray
) -> None:
    passages.add_to_terms(_scaled_sums(passages, vectors, scales), total)


def _add_outer_products(
    total: np.ndarray, passages: Passages, vectors: np.ndarray, scales: np.ndarray
) -> None:
    for _, sums in _scaled_sums(passages, vectors, np.sqrt(scales)):
        total += sums.T @ sums


def _sum_bands(batches: Batches) -> Iterator[tuple]:
    totals = {}
    for batch in batches:
        for band, values in zip(batch["band"].to_pylist(), batch["values"]):
            partial_sum = np.frombuffer(values.as_buffer(), np.float32).astype(
                np.float64
            )
            totals[band] = totals.get(band, 0) + partial_sum
    for band, total in totals.items():
        yield [band], [total.astype(np.float32).tobytes()]
