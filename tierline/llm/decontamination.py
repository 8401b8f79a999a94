"""Detect verbatim or paraphrased benchmark items in documents using latent semantic retrieval.

Each document passage is compared with each benchmark passage by cosine similarity in a latent
space. A similar pair aligns the item with the document. The surrounding words are then verified
by longest common subsequence (LCS); a weak match also requires the answer or a long shared n-gram.
Short or heavily paraphrased items may have low similarity, so an index of rare words and n-grams
adds every other pair that could pass verification, making the result equal to an all-pairs check.
The benchmark is broadcast in blocks of bounded size; the corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from math import ceil
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm import anchors, latent
from tierline.llm.anchors import AnchorIndex, Anchor
from tierline.llm.batches import add_computed_columns, to_python_strings
from tierline.llm.columns import add_struct_fields, text_or_empty
from tierline.llm.latent import LatentSpace, Passages
from tierline.llm.words import TokenizedTexts, offsets, group_indices
from tierline.sources.scratch import materialize

STRIDE = 8
DIMENSIONS = 128
BLOCK_BYTES = 2 * 1024**2

# Each fit task outputs a full basis, so it needs enough input to justify that overhead.
_MIN_FIT_BYTES_PER_TASK = 4 * 1024**2
_MAX_FIT_BYTES_PER_TASK = 256 * 1024**2
_MIN_INFORMATIVE_WORDS = 4
_PAIR_BATCH_SIZE = 256
_WORD_HASH_BUCKETS = 2**11
_MATCH_COLUMNS = {
    "contaminated": "boolean",
    "lcs_ratio": "double",
    "lcs_words": "int",
    "answer_found": "boolean",
    "item_id": "bigint",
    "cosine": "double",
    "start_word": "bigint",
}


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for selecting candidate passages and confirming contamination.

    Items are compared in excerpts of ``excerpt_words``, so part of a long item can match. The
    document must contain ``sure_overlap`` of the excerpt's words in order, ``loose_overlap`` of
    them with the answer nearby, or ``run_words`` consecutive words regardless of overlap ratio.
    Every match requires at least ``min_words``, or all words of a shorter item. An item without an
    answer is treated as a completion task, with its last ``closing_words`` words as the answer.
    """

    min_cosine: float = 0.6
    sure_overlap: float = 0.7
    loose_overlap: float = 0.45
    min_words: int = 8
    excerpt_words: int = 64
    closing_words: int = 4
    run_words: int = 13

    def words_needed(self, size: int, answered: bool) -> int:
        """Return the minimum LCS length required for an excerpt of ``size`` words."""
        min_ratio = (
            self.loose_overlap
            if answered
            else max(self.loose_overlap, self.sure_overlap)
        )
        return max(ceil(min_ratio * size), min(self.min_words, size), 1)


class Match(NamedTuple):
    """Verification result for one candidate. Stronger matches sort higher."""

    contaminated: bool = False
    lcs_ratio: float | None = None
    lcs_words: int | None = None
    answer_found: bool | None = None
    item_id: int | None = None
    cosine: float | None = None
    start_word: int | None = None


def fit(
    docs: DataFrame,
    benchmark: DataFrame,
    stride: int = STRIDE,
    dimensions: int = DIMENSIONS,
    fit_documents: int | None = None,
) -> LatentSpace:
    """Compute IDF weights over the full corpus and fit the latent space used for retrieval.

    The SVD uses every benchmark and document passage. Both datasets get the same total weight,
    so the space separates benchmark items while still representing ordinary text. For a quick
    trial, ``fit_documents`` limits the SVD to that many document ids, sampled by hash.
    """
    sample_key = F.xxhash64("doc_id").alias("draw")
    size = F.octet_length(text_or_empty("text")).alias("size")
    corpus = materialize(latent.encode_terms(docs.select(sample_key, size, "text")))
    items = materialize(
        latent.encode_terms(_distinct_items(benchmark).select(size, "text"))
    )
    idf = latent.compute_idf(corpus, stride)
    if fit_documents is not None:
        sampled_keys = (
            corpus.select("draw").distinct().orderBy("draw").limit(fit_documents)
        )
        corpus = corpus.join(F.broadcast(sampled_keys), "draw")
    corpus_bytes, item_bytes = (
        df.agg(F.sum("size")).first()[0] or 1 for df in (corpus, items)
    )
    weighted = corpus.select(
        "terms", F.lit((item_bytes / corpus_bytes) ** 0.5).alias("weight")
    )
    weighted = weighted.unionByName(items.select("terms", F.lit(1.0).alias("weight")))
    total_bytes = corpus_bytes + item_bytes
    cores = docs.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        min(total_bytes / _MIN_FIT_BYTES_PER_TASK, cores),
        total_bytes / _MAX_FIT_BYTES_PER_TASK,
    )
    return latent.fit(weighted.coalesce(ceil(num_tasks)), idf, stride, dimensions)


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    space: LatentSpace,
    criteria: MatchCriteria = MatchCriteria(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a ``contaminated`` flag and the strongest benchmark match to each document.

    The match columns are ``item_id``, ``start_word`` of the aligned span, passage ``cosine``
    similarity, ``lcs_words``, ``lcs_ratio`` and ``answer_found``. They are null for clean
    documents, and ties go to the highest ``item_id``. ``benchmark`` has ``item_id``, ``text``
    and optionally ``answer``. Case and punctuation are ignored, and text that is null or has no
    words never matches on either side. Each ``block_bytes`` of benchmark data adds one more
    search of the corpus within the same scan.

    Texts are never truncated, and an empty benchmark produces no matches. Duplicate rows get
    identical results, and empty input returns empty output. Other columns are preserved, including
    nulls, unless an output column has the same name.
    """
    sc = docs.sparkSession.sparkContext
    broadcast_space = sc.broadcast(space)

    def add_block_matches(df: DataFrame, block: pa.Table) -> DataFrame:
        index = sc.broadcast(ItemIndex(block, space, criteria))

        def search(texts: pa.Array) -> list[tuple]:
            return list(
                zip(
                    *index.value.search(to_python_strings(texts), broadcast_space.value)
                )
            )

        return add_computed_columns(df, text_or_empty("text"), _MATCH_COLUMNS, search)

    first_block, *remaining_blocks = _split_into_blocks(
        _distinct_items(benchmark), block_bytes
    )
    result_df = add_block_matches(docs, first_block.toArrow())
    prev_match_col = f"_{uuid4().hex}"
    for block in remaining_blocks:
        result_df = add_block_matches(
            result_df.withColumn(prev_match_col, F.struct(*_MATCH_COLUMNS)),
            block.toArrow(),
        )
        best_match = F.greatest(prev_match_col, F.struct(*_MATCH_COLUMNS))
        result_df = add_struct_fields(result_df, best_match, _MATCH_COLUMNS).drop(
            prev_match_col
        )
    return result_df


def lcs_length(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the length of the longest common subsequence, bit-parallel (Hyyrö 2004)."""
    position_masks = {}
    for position, word in enumerate(first):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(first)) - 1
    for mask in filter(None, map(position_masks.get, second)):
        matched = row & mask
        row = (row + matched | row - matched) & full_mask
    return len(first) - row.bit_count()


def has_common_ngram(first: Sequence[int], second: Sequence[int], length: int) -> bool:
    """Return whether two sequences share an n-gram of ``length`` words."""

    def iter_ngrams(words: Sequence[int]) -> Iterator[tuple]:
        return zip(*(words[shift:] for shift in range(length)))

    return not set(iter_ngrams(first)).isdisjoint(iter_ngrams(second))


class ItemIndex:
    """Search index of the words, answers, passage vectors and anchors in one benchmark block."""

    def __init__(
        self, items: pa.Table, space: LatentSpace, criteria: MatchCriteria
    ) -> None:
        self._criteria = criteria
        self._ids = items["item_id"].to_pylist()
        words = TokenizedTexts(to_python_strings(items["text"]))
        answers = TokenizedTexts(to_python_strings(items["answer"]))
        passages = Passages(words, space.stride)
        self._words = np.split(passages.hashes, words.bounds[1:-1])
        self._answers = np.split(answers.hashes(), answers.bounds[1:-1])
        self._item = passages.text
        self._start = passages.start
        self._vectors = list(space.embed(passages))
        pairs = zip(self._item.tolist(), self._start.tolist())
        excerpts = [
            (item, *self._excerpt(item, item_pos, space.stride))
            for item, item_pos in pairs
        ]
        # Offset in words from the start of the verification window to the document passage.
        self._lead = self._start - np.array(
            [begin - padding for _, begin, _, padding in excerpts], int
        )
        self._screen = _WordOverlapFilter(
            passages.hashes, words.bounds, excerpts, criteria
        )
        passage_counts = {
            excerpt: len(list(group)) for excerpt, group in groupby(excerpts)
        }
        excerpt_anchors = [self._clues(*excerpt, space) for excerpt in passage_counts]
        self._anchors = AnchorIndex(
            [anchor for group in excerpt_anchors for anchor in group]
        )
        self._excerpt_of_clue = group_indices(
            np.array([len(group) for group in excerpt_anchors], int)
        )
        self._excerpt_bounds = offsets(list(passage_counts.values()))

    def candidates(self, passages: Passages, space: LatentSpace) -> Iterator[tuple]:
        """Yield (text, text position, item, item position, cosine) for similar or anchored pairs.

        A pair is filtered out only if it shares too few words to pass ``check``.
        """
        buckets = _slots(passages.hashes)
        for batch_start, vectors in space.embed(passages):
            positions = passages.position[batch_start : batch_start + len(vectors)]
            anchored, begins, ends = self._anchored(passages.hashes, positions)
            for query_start, queries in self._vectors:
                cosines = vectors @ queries.T
                similar_pairs = _indices_at_least(cosines, self._criteria.min_cosine)
                in_batch = (anchored >= query_start) & (
                    anchored < query_start + len(queries)
                )
                range_idx, rows = anchors.expand_ranges(
                    begins[in_batch], ends[in_batch]
                )
                anchored_pairs = (
                    rows * len(queries) + anchored[in_batch][range_idx] - query_start
                )
                rows, columns = np.divmod(
                    np.union1d(similar_pairs, anchored_pairs), len(queries)
                )
                starts = positions[rows] - self._lead[query_start + columns]
                has_overlap = self._screen.passes(
                    buckets, starts, query_start + columns
                )
                rows = rows[has_overlap]
                columns = columns[has_overlap]
                passage_idx = batch_start + rows
                query_idx = query_start + columns
                fields = passages.text[passage_idx], passages.start[passage_idx]
                fields += (
                    self._item[query_idx],
                    self._start[query_idx],
                    cosines[rows, columns],
                )
                yield from zip(*(field.tolist() for field in fields))

    def search(self, texts: Sequence[str], space: LatentSpace) -> list[Match]:
        """Return the strongest verified match for each text, or an empty ``Match`` if none."""
        words = TokenizedTexts(texts)
        passages = Passages(words, space.stride)
        documents = np.split(passages.hashes, words.bounds[1:-1])
        best_matches = [Match()] * len(texts)
        for doc_idx, pairs in groupby(
            self.candidates(passages, space), lambda pair: pair[0]
        ):
            # Cache results so pairs with the same excerpt and alignment are verified only once.
            match_cache = {}
            for _, doc_pos, item, item_pos, cosine in pairs:
                key = (
                    item,
                    self._excerpt(item, item_pos, space.stride),
                    doc_pos - item_pos,
                )
                if key not in match_cache:
                    document = documents[doc_idx]
                    match_cache[key] = self.check(
                        document, doc_pos, item, item_pos, space.stride
                    )
                if match := match_cache[key]:
                    best_matches[doc_idx] = max(
                        best_matches[doc_idx], match._replace(cosine=round(cosine, 4))
                    )
        return best_matches

    def check(
        self, document: np.ndarray, doc_pos: int, item: int, item_pos: int, stride: int
    ) -> Match | None:
        """Verify that a document contains an item, given approximately aligned word positions."""
        criteria = self._criteria
        item_words = self._words[item]
        begin, size, padding = self._excerpt(item, item_pos, stride)
        start = doc_pos - (item_pos - begin)
        excerpt = item_words[begin : begin + size].tolist()
        window = document[max(start - padding, 0) : start + size + padding].tolist()
        answer, max_answer_end = self._answer(item, begin)
        answer_found = (
            answer.tobytes()
            in document[max(start - padding, 0) : start + max_answer_end].tobytes()
        )
        min_lcs = criteria.words_needed(size, answer_found)
        # Check unordered overlap first: it is cheaper than LCS and rejects most candidates.
        present = bytes(map(set(window).__contains__, excerpt))
        if present.count(1) < min_lcs and b"\x01" * criteria.run_words not in present:
            return None
        lcs_words = lcs_length(excerpt, window)
        if lcs_words < min(criteria.min_words, size):
            return None
        if lcs_words < min_lcs and not has_common_ngram(
            excerpt, window, criteria.run_words
        ):
            return None
        return Match(
            True,
            lcs_words / size,
            lcs_words,
            answer_found,
            self._ids[item],
            None,
            max(start, 0),
        )

    def _excerpt(self, item: int, item_pos: int, stride: int) -> tuple[int, int, int]:
        """Return the start, size and padding, in words, of the excerpt around a passage."""
        length = len(self._words[item])
        size = min(length, self._criteria.excerpt_words)
        begin = min(max(item_pos + stride - size // 2, 0), length - size)
        return begin, size, 2 * stride + size // 8

    def _answer(self, item: int, begin: int) -> tuple[np.ndarray, int]:
        """Return an item's answer and its maximum end offset from the start of the excerpt."""
        criteria = self._criteria
        item_words = self._words[item]
        answer = self._answers[item]
        answer = answer if len(answer) else item_words[-criteria.closing_words :]
        return answer, len(item_words) - begin + len(answer) + criteria.excerpt_words

    def _clues(
        self, item: int, begin: int, size: int, padding: int, space: LatentSpace
    ) -> list[Anchor]:
        """Build anchors such that at least one matches wherever ``check`` accepts the excerpt."""
        criteria = self._criteria
        excerpt = self._words[item][begin : begin + size]
        answer, max_answer_end = self._answer(item, begin)
        # Anchoring on a nearby multi-word answer finds weak matches faster than single words do.
        use_answer = len(answer) >= _MIN_INFORMATIVE_WORDS and size == len(
            self._words[item]
        )
        suffix = answer[-_MIN_INFORMATIVE_WORDS:]
        excerpt_anchors = (
            [
                anchors.build_ngram_anchor(
                    suffix, _MIN_INFORMATIVE_WORDS, padding + max_answer_end
                )
            ]
            if use_answer
            else []
        )
        min_lcs = criteria.words_needed(size, answered=not use_answer)
        span = size + 2 * padding
        if min_lcs <= size:
            excerpt_anchors.append(
                anchors.build_rare_word_anchor(
                    excerpt, space.frequencies(excerpt), min_lcs, span
                )
            )
        if criteria.run_words <= size:
            excerpt_anchors.append(
                anchors.build_ngram_anchor(excerpt, criteria.run_words, span)
            )
        return excerpt_anchors

    def _anchored(
        self, hashes: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return item passages with anchor hits and their candidate ranges in ``positions``."""
        margin = self._anchors.longest_span
        origin = max(positions[0] - margin, 0)
        anchor_idx, earliest, latest = self._anchors.find(
            hashes[origin : positions[-1] + margin]
        )
        excerpt_idx = self._excerpt_of_clue[anchor_idx]
        bounds = self._excerpt_bounds
        hit_idx, query_idx = anchors.expand_ranges(
            bounds[excerpt_idx], bounds[excerpt_idx + 1]
        )
        shift = origin + self._lead[query_idx]
        begins = np.searchsorted(positions, earliest[hit_idx] + shift)
        return (
            query_idx,
            begins,
            np.searchsorted(positions, latest[hit_idx] + shift, side="right"),
        )


class _WordOverlapFilter:
    """Vectorized prefilter that checks whether a document has enough of an excerpt's words.

    Word order and text boundaries are ignored, and words in the same hash bucket count as equal.
    This only adds false positives, so no pair that ``ItemIndex.check`` would accept is rejected.
    """

    def __init__(
        self,
        hashes: np.ndarray,
        bounds: np.ndarray,
        excerpts: list[tuple],
        criteria: MatchCriteria,
    ) -> None:
        item, begin, self._size, padding = np.array(excerpts, int).reshape(-1, 4).T
        self._slots = _slots(hashes)
        self._begin = bounds[item] + begin
        self._span = self._size + 2 * padding
        self._run_words = criteria.run_words
        self._needed = np.array(
            [criteria.words_needed(size, True) for size in self._size.tolist()]
        )

    def passes(
        self, buckets: np.ndarray, starts: np.ndarray, excerpts: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the excerpts that sufficiently overlap their window of ``buckets``."""
        passed = np.empty(len(excerpts), bool)
        for batch_start in range(0, len(excerpts), _PAIR_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _PAIR_BATCH_SIZE)
            present = self._present(buckets, starts[batch], excerpts[batch])
            counts = np.zeros((len(present), present.shape[1] + 1), np.int32)
            np.cumsum(present, axis=1, out=counts[:, 1:])
            shifted = counts[:, self._run_words :]
            has_run = (shifted - counts[:, : shifted.shape[1]] == self._run_words).any(
                1
            )
            passed[batch] = has_run | (counts[:, -1] >= self._needed[excerpts[batch]])
        return passed

    def _present(
        self, buckets: np.ndarray, starts: np.ndarray, excerpts: np.ndarray
    ) -> np.ndarray:
        """Return a mask, one row per pair, of the excerpt words found in the document window."""
        size = self._size[excerpts, None]
        span = self._span[excerpts, None]
        word_idx = np.arange(size.max())
        table_offsets = np.arange(len(excerpts))[:, None] * _WORD_HASH_BUCKETS
        windows = starts[:, None] + np.minimum(np.arange(span.max()), span - 1)
        seen = np.zeros(len(excerpts) * _WORD_HASH_BUCKETS, bool)
        seen[table_offsets + buckets.take(windows, mode="clip")] = True
        excerpt_buckets = self._slots.take(
            self._begin[excerpts, None] + word_idx, mode="clip"
        )
        return seen.take(table_offsets + excerpt_buckets) & (word_idx < size)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.uint16) & (_WORD_HASH_BUCKETS - 1)


def _indices_at_least(matrix: np.ndarray, threshold: float) -> np.ndarray:
    """Return the flat indices of values >= ``threshold``. Optimized for few matching rows."""
    rows = np.flatnonzero(matrix.max(1) >= threshold)
    row_idx, columns = np.divmod(
        np.flatnonzero(matrix[rows] >= threshold), matrix.shape[1]
    )
    return rows[row_idx] * matrix.shape[1] + columns


def _distinct_items(benchmark: DataFrame) -> DataFrame:
    """Deduplicate benchmark items, replacing a null ``item_id`` with -1."""
    answer = text_or_empty("answer") if "answer" in benchmark.columns else F.lit("")
    item_id = F.coalesce(F.col("item_id").cast("bigint"), F.lit(-1)).alias("item_id")
    items = benchmark.select(
        item_id, text_or_empty("text").alias("text"), answer.alias("answer")
    )
    return items.distinct()


def _split_into_blocks(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Compute the total size and hash items into one or more blocks of about ``block_bytes``."""
    total_bytes = items.agg(
        F.sum(F.octet_length("text") + F.octet_length("answer"))
    ).first()[0]
    num_blocks = ceil((total_bytes or 1) / block_bytes)
    block_id = F.pmod(F.xxhash64(*items.columns), F.lit(num_blocks))
    return [items.filter(block_id == i) for i in range(num_blocks)]
