"""An inverted index that finds windows containing enough of a given set of words or n-grams.

It can return false positives but no false negatives, so it can prefilter for an expensive check.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tierline.llm.words import offsets, group_indices

# Cost model for anchor selection, affecting performance but not results: the cost of a false
# positive in index hits, and how much more frequent words are within their language or topic.
_FALSE_POSITIVE_COST = 200
_CLUSTERING_FACTOR = 4


class Anchor(NamedTuple):
    """Matches a window of ``span`` words with at least ``needed`` n-grams from ``keys``.

    ``length`` is the n-gram size in words.
    """

    keys: np.ndarray
    length: int
    needed: int
    span: int


def ngram_keys(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return an order-independent hash key for each n-gram of ``length`` words."""
    prefix_sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes)))
    return prefix_sums[length:] - prefix_sums[:-length]


def build_ngram_anchor(hashes: np.ndarray, length: int, span: int) -> Anchor:
    """Build an anchor matching any window that shares a ``length``-word n-gram with the input."""
    return Anchor(np.unique(ngram_keys(hashes, length)), length, 1, span)


def build_rare_word_anchor(
    hashes: np.ndarray, frequencies: np.ndarray, min_overlap: int, span: int
) -> Anchor:
    """Build an anchor matching any window that contains ``min_overlap`` of the input words.

    After dropping the ``min_overlap - n`` most frequent words, such a window still contains ``n``
    of the rest. The ``n`` with the lowest expected cost is used.
    """
    order = np.argsort(frequencies)
    min_hits = np.arange(1, min_overlap + 1)
    max_missing = len(hashes) - min_overlap
    hit_rates = np.cumsum(frequencies[order], dtype=np.float64)[max_missing:]
    false_positives = np.minimum(
        np.cumprod(_CLUSTERING_FACTOR * span / min_hits) * hit_rates**min_hits, span
    )
    best_n = int(
        min_hits[np.argmin(hit_rates + _FALSE_POSITIVE_COST * false_positives)]
    )
    return Anchor(np.unique(hashes[order[: max_missing + best_n]]), 1, best_n, span)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into two arrays: each element's range index and its value."""
    sizes = np.maximum(ends - starts, 0)
    range_ids = group_indices(sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - offsets(sizes)[:-1])[range_ids],
    )


class AnchorIndex:
    """An inverted index for matching multiple anchors at once."""

    def __init__(self, anchors: Sequence[Anchor]) -> None:
        self._needed = np.array([anchor.needed for anchor in anchors], np.int64)
        self._span = np.array([anchor.span for anchor in anchors], np.int64)
        lengths = {anchor.length for anchor in anchors}
        self._postings = [_Postings(anchors, length) for length in lengths]
        self.longest_span = int(self._span.max(initial=0))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return matching anchor indices with their earliest and latest window start positions.

        An anchor appears once per contiguous range of start positions.
        """
        hits = [postings.hits(hashes) for postings in self._postings]
        hits = np.sort(np.concatenate([np.zeros(0, np.int64), *hits]))
        anchor_ids = hits >> 32
        last_hit_idx = np.arange(len(hits)) + self._needed[anchor_ids] - 1
        earliest = hits.take(last_hit_idx, mode="clip") - self._span[anchor_ids] + 1
        is_match = (last_hit_idx < len(hits)) & (earliest <= hits)
        anchor_ids = anchor_ids[is_match]
        earliest = earliest[is_match]
        latest = hits[is_match]
        is_range_start = np.ones(len(anchor_ids), bool)
        is_range_start[1:] = earliest[1:] > latest[:-1] + 1
        anchor_ids = anchor_ids[is_range_start]
        return (
            anchor_ids,
            earliest[is_range_start] - (anchor_ids << 32),
            latest[np.roll(is_range_start, -1)] - (anchor_ids << 32),
        )


class _Postings:
    """Posting lists mapping each n-gram of a given length to the anchors that contain it."""

    def __init__(self, anchors: Sequence[Anchor], length: int) -> None:
        anchor_keys = [
            anchor.keys if anchor.length == length else anchor.keys[:0]
            for anchor in anchors
        ]
        keys = np.concatenate(anchor_keys)
        self._length = length
        self._clues = group_indices(list(map(len, anchor_keys)))[np.argsort(keys)]
        self._keys, counts = np.unique(keys, return_counts=True)
        self._bounds = offsets(counts)
        # Prefilter with a sparse bitmap of the keys' low bits, so most n-grams skip binary search.
        self._known = np.zeros(16 << len(self._keys).bit_length(), bool)
        self._known[self._slots(self._keys)] = True

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """Return hits packed as int64: anchor index in the high 32 bits, position in the low 32."""
        keys = ngram_keys(hashes, self._length)
        positions = np.flatnonzero(self._known.take(self._slots(keys)))
        key_idx = np.searchsorted(self._keys, keys[positions])
        is_match = self._keys.take(key_idx, mode="clip") == keys[positions]
        match_idx, posting_idx = expand_ranges(
            self._bounds[key_idx[is_match]], self._bounds[key_idx[is_match] + 1]
        )
        return self._clues[posting_idx] << 32 | positions[is_match][match_idx]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & (len(self._known) - 1)
