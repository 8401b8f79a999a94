"""Tokenization with a ``tokenizers`` vocabulary, caching words to avoid re-encoding them."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tierline.llm.batches import add_computed_columns, chunk_slices, to_python_strings
from tierline.llm.columns import text_or_empty
from tierline.llm.words import offsets

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Bytes of text per lookup batch, and the maximum number of distinct words cached per worker.
ENCODING_CHUNK_SIZE = 2**22
REMEMBERED_WORDS = 750_000
MAX_CACHED_WORD_LENGTH = 32

_WORDS_PER_CALL = 64
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_PROBE_TEXT = "One word, 12 345.\nIt's  two\n\n(naïve) lines:\tend   x "


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words; return a zero-copy word array and each text's offset into it.

    Splits occur before each single space or line feed between two other characters, and before a
    full stop or comma that follows an ASCII letter.
    """
    _, offset_buffer, data = (texts := texts.cast(pa.binary())).buffers()
    text_bounds = np.frombuffer(
        offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    )
    start, end = text_bounds[0], text_bounds[-1]
    content = np.frombuffer(data, np.uint8)[start:end]
    before = content[:-2]
    current = content[1:-1]
    after = content[2:]
    is_single_space = (
        ((current == ord(" ")) | (current == ord("\n")))
        & (before > ord(" "))
        & (after > ord(" "))
    )
    for lead_byte in _UNICODE_SPACE_LEAD_BYTES:
        is_single_space &= after != lead_byte
    after_letter = (before | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1 : 1 + len(is_single_space)] = is_single_space | (
        after_letter & ((current == ord(".")) | (current == ord(",")))
    )
    is_boundary[text_bounds - start] = True
    word_bounds = np.flatnonzero(is_boundary).astype(np.int32) + start
    words = pa.Array.from_buffers(
        pa.binary(), len(word_bounds) - 1, [None, pa.py_buffer(word_bounds), data]
    )
    return words, np.searchsorted(word_bounds, text_bounds)


class WordwiseEncoder:
    """Encodes texts word by word, which is exact if no token spans a word boundary.

    Words repeat so often that fewer than 10% need encoding. The first distinct words seen, which
    include all frequent ones, are cached across calls. The cache is stored in two Arrow arrays,
    which use a fifth of the memory of a dict.
    """

    def __init__(self, encode_words: Callable[[Sequence[str]], pa.Array]) -> None:
        self._encode_words = encode_words
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, text_bounds = split_into_words(texts)
        dict_encoded = words.dictionary_encode()
        ids_per_word = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(text_bounds), ids_per_word.values
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        # Build the hash table on the batch's words (the smaller side) and probe with the cache.
        positions = pc.index_in(self._words, value_set=distinct_words)
        hits = positions.drop_null().to_numpy()
        cached_ids = self._ids.filter(positions.is_valid())
        misses = np.delete(np.arange(len(distinct_words)), hits)
        all_ids = pa.concat_arrays(
            [cached_ids, self._learn(distinct_words.take(misses))]
        )
        return all_ids.take(np.argsort(np.concatenate([hits, misses])))

    def _learn(self, words: pa.Array) -> pa.Array:
        """Encode uncached words and cache the short ones until the cache is full."""
        encoded = (
            self._encode_words(to_python_strings(words[chunk]))
            for chunk in chunk_slices(words)
        )
        ids = pa.chunked_array(encoded, TOKEN_IDS_TYPE).combine_chunks()
        if free_slots := REMEMBERED_WORDS - len(self._words):
            is_short = pc.binary_length(words).to_numpy() <= MAX_CACHED_WORD_LENGTH
            to_cache = np.flatnonzero(is_short)[:free_slots]
            self._words = pa.concat_arrays([self._words, words.take(to_cache)])
            self._ids = pa.concat_arrays([self._ids, ids.take(to_cache)])
        return ids


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` JSON file, which only needs to exist on the driver.

    ``by_word`` declares that no token spans a :func:`split_into_words` boundary. This holds for
    most vocabularies and makes encoding several times faster. No special tokens are added; special
    token strings in the text are encoded as those tokens unless ``specials_as_text`` is set.
    """

    path: str
    by_word: bool = False
    specials_as_text: bool = False

    def encoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a picklable function that maps an array of texts to an array of token id lists."""
        tokenizer = _PicklableTokenizer(
            Path(self.path).read_text("utf-8"), self.specials_as_text
        )
        if not self.by_word:
            return tokenizer.encode_texts
        word_encoder = WordwiseEncoder(tokenizer.encode_words)
        probe = pa.array([_PROBE_TEXT])
        if not word_encoder(probe).equals(tokenizer.encode_texts(probe)):
            raise ValueError(f"{self.path} cannot be applied word by word")
        return word_encoder


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` for the full ``text``; null or empty text gives an empty array."""
    encoder = docs.sparkSession.sparkContext.broadcast(vocabulary.encoder())
    output_schema = {"token_ids": "array<int>"}
    return add_computed_columns(
        docs,
        text_or_empty("text"),
        output_schema,
        lambda texts: [encoder.value(texts)],
        ENCODING_CHUNK_SIZE,
    )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, the output length of :func:`encode`, without sending the ids to the JVM.

    Null or empty text has length 0, and text is never truncated. Duplicate rows get identical
    results, and empty input gives empty output. Other columns, including nulls, pass through
    unchanged unless an output column has the same name.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(vocabulary.encoder())

    def compute_lengths(texts: pa.Array) -> list[pa.Array]:
        return [pc.list_value_length(encoder.value(texts)).cast(pa.int64())]

    return add_computed_columns(
        docs,
        text_or_empty("text"),
        {"n_tokens": "bigint"},
        compute_lengths,
        ENCODING_CHUNK_SIZE,
    )


class _PicklableTokenizer:
    """A tokenizer that neither truncates nor pads, and keeps its settings when pickled."""

    def __init__(self, tokenizer_json: str, specials_as_text: bool) -> None:
        self._arguments = tokenizer_json, specials_as_text
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text

    def __reduce__(self) -> tuple:
        return type(self), self._arguments

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        encode_text = self._tokenizer.encode
        id_lists = (
            encode_text(text, add_special_tokens=False).ids
            for text in to_python_strings(texts)
        )
        return pa.array([np.array(ids, np.int32) for ids in id_lists], TOKEN_IDS_TYPE)

    def encode_words(self, words: Sequence[str]) -> pa.Array:
        """Encode plain alphabetic words in batches to amortize call overhead, and others singly."""
        is_plain = np.array([word[0] in " \n" and word[1:].isalpha() for word in words])
        other_ids = self.encode_texts(pa.array(compress(words, ~is_plain), pa.string()))
        all_ids = pa.concat_arrays(
            [other_ids, self._encode_in_runs(list(compress(words, is_plain)))]
        )
        return all_ids.take(np.argsort(np.argsort(is_plain, kind="stable")))

    def _encode_in_runs(self, words: list[str]) -> pa.Array:
        word_bounds = offsets(list(map(len, words)))
        ids = []
        token_ends = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch_text, char_offset = "".join(
                words[start : start + _WORDS_PER_CALL]
            ), int(word_bounds[start])
            encoding = self._tokenizer.encode(batch_text, add_special_tokens=False)
            ids += encoding.ids
            token_ends += [char_offset + end for _, end in encoding.offsets]
        token_offsets = np.searchsorted(token_ends, word_bounds, side="right")
        return pa.ListArray.from_arrays(token_offsets, pa.array(ids, pa.int32()))
