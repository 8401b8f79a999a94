"""Vectorized word and character n-gram hashing for batches of texts."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from functools import lru_cache

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_SPACE = ord(" ")

# Inclusive code point ranges of scripts written without spaces between words.
UNSPACED_SCRIPTS = (
    (0x0E00, 0x0EFF),  # Thai and Lao
    (0x1000, 0x109F),  # Myanmar
    (0x1780, 0x17FF),  # Khmer
    (0x3040, 0x30FF),  # Hiragana and Katakana
    (0x3400, 0x9FFF),  # Han
    (0xF900, 0xFAFF),  # Han, compatibility forms
    (0x20000, 0x3FFFF),  # Han, rare and historic
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    mixed = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each element's group index, for contiguous groups of the given sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return the start offsets of contiguous groups of the given sizes, then the total length."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


class TokenizedTexts:
    """The ordered tokens of a batch of texts: case-folded runs of letters, marks and digits.

    In ``UNSPACED_SCRIPTS``, such as Chinese, each character is a separate token.
    Text ``i`` has ``counts[i]`` tokens, at indices ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    def __init__(self, texts: Sequence[str]) -> None:
        code_points, text_offsets = _to_code_points(texts)
        in_token = _category_mask("LMN").take(code_points)
        is_word_char = _word_char_mask().take(code_points)
        is_boundary = ~(is_word_char[:-1] & is_word_char[1:])
        self._before = np.flatnonzero(in_token[1:] & is_boundary)
        self._last = np.flatnonzero(in_token[:-1] & is_boundary)
        # Polynomial rolling hash: prefix sums give any substring's hash with one subtraction.
        powers, inverse_powers = _hash_powers(len(code_points).bit_length())
        self._sums = np.cumsum(code_points * powers[: len(code_points)])
        self._shifts = inverse_powers[self._before]
        self.bounds = np.searchsorted(self._before, text_offsets)
        self.counts = np.diff(self.bounds)
        self.lengths = self._last - self._before

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each token, or of its first ``prefix_length`` characters."""
        ends = self._last
        if prefix_length is not None:
            ends = np.minimum(ends, self._before + prefix_length)
        return mix64((self._sums[ends] - self._sums[self._before]) * self._shifts)


def hash_char_ngrams(
    texts: Sequence[str], ngram_sizes: Sequence[int]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, return the 64-bit n-gram hashes and their source text indices.

    Texts are case-folded and space-padded, and each run of non-letters collapses to one space.
    """
    code_points, text_offsets = _to_code_points(texts)
    is_letter = _category_mask("LM").take(code_points)
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[text_offsets[:-1]] = True
    chars = np.where(is_letter, code_points, _SPACE)[keep_mask].astype(np.uint64)
    text_ids = group_indices(
        np.add.reduceat(keep_mask, text_offsets[:-1], dtype=np.int64)
    )
    results, ngram_hashes = [], chars
    for n in range(1, max(ngram_sizes) + 1):
        if n in ngram_sizes:
            start_text_ids = text_ids[: len(ngram_hashes)]
            within_text = start_text_ids == text_ids[n - 1 :]
            results.append(
                (mix64(ngram_hashes[within_text]), start_text_ids[within_text])
            )
        ngram_hashes = ngram_hashes[:-1] * np.uint64(_HASH_BASE) + chars[n:]
    return results


def _to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the case-folded, space-padded texts and return their code points and offsets."""
    padded = [f" {text.casefold()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return code_points, offsets([len(text) for text in padded])


@lru_cache(maxsize=2)
def _category_mask(initials: str) -> np.ndarray:
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter((category[0] in initials for category in categories), bool)


@lru_cache(maxsize=1)
def _word_char_mask() -> np.ndarray:
    """Return a mask of the code points that can be part of a multi-character token."""
    mask = _category_mask("LMN").copy()
    for first, last in UNSPACED_SCRIPTS:
        mask[first : last + 1] = False
    return mask


@lru_cache(maxsize=3)
def _hash_powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    return tuple(np.cumprod(np.full(2**bits, base, np.uint64)) for base in bases)
