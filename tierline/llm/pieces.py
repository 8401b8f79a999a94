"""A backtracking SentencePiece BPE encoder and its decoder.

Repeatedly merging the highest-scoring pair is slow on long words. However, a sequence of pieces
is the BPE encoding if and only if every adjacent pair, concatenated and re-encoded, splits at the
same boundary. The encoder therefore takes the longest matching piece, checks it against its
predecessor, and falls back to shorter ones. Only one valid sequence can end at any position, so
a failed position never needs retrying; tracking failures in a bitset keeps the runtime linear.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cache, lru_cache, partial
from itertools import pairwise
from math import inf

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.batches import add_computed_columns, chunk_slices, to_python_strings
from tierline.llm.columns import text_or_empty
from tierline.llm.piece_model import SPACE_MARK, PieceType, PieceModel
from tierline.llm.tokenizing import ENCODING_CHUNK_SIZE, TOKEN_IDS_TYPE, WordwiseEncoder
from tierline.llm.words import offsets

PAIR_CACHE_SIZE = 2**17

_ENCODED_COLUMNS = {"token_ids": "array<int>", "n_tokens": "bigint"}
_DECODED_COLUMNS = {"decoded": "string"}
_CROSS_WORD_PATTERN = re.compile(r"[^ ][ \n]|[A-Za-z][.,]")
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode(docs_df: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for each full ``text``, without BOS or EOS tokens.

    A null or empty text has no ids. Time and memory are linear in the text length, even if the
    text is a single word.

    Ties between merges go to the leftmost pair. Duplicate rows get identical results, and empty
    input returns no rows. Other columns are preserved, including nulls, unless an output column
    has the same name.
    """
    broadcast_codec = docs_df.sparkSession.sparkContext.broadcast(Codec(model))

    def encode_chunk(texts: pa.Array) -> list[pa.Array]:
        return _with_lengths(broadcast_codec.value.encode(texts))

    return add_computed_columns(
        docs_df,
        text_or_empty("text"),
        _ENCODED_COLUMNS,
        encode_chunk,
        ENCODING_CHUNK_SIZE,
    )


def decode(tokens_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a new ``decoded`` text column.

    Null lists, null ids and control ids produce no text, and each invalid UTF-8 byte is replaced
    with U+FFFD. An id outside the vocabulary fails the job.
    """
    broadcast_codec = tokens_df.sparkSession.sparkContext.broadcast(Codec(model))
    ids = F.array_compact(F.coalesce(F.col("token_ids").cast("array<int>"), F.array()))
    return add_computed_columns(
        tokens_df,
        ids,
        _DECODED_COLUMNS,
        lambda id_lists: [broadcast_codec.value.decode(id_lists)],
    )


def round_trip(docs_df: DataFrame, model: PieceModel) -> DataFrame:
    """Add the output columns of :func:`encode` followed by :func:`decode` in a single pass."""
    broadcast_codec = docs_df.sparkSession.sparkContext.broadcast(Codec(model))

    def round_trip_chunk(texts: pa.Array) -> list[pa.Array]:
        ids = broadcast_codec.value.encode(texts)
        decoded = [
            broadcast_codec.value.decode(ids[chunk]) for chunk in chunk_slices(ids)
        ]
        return [*_with_lengths(ids), pa.concat_arrays(decoded)]

    return add_computed_columns(
        docs_df,
        text_or_empty("text"),
        _ENCODED_COLUMNS | _DECODED_COLUMNS,
        round_trip_chunk,
        ENCODING_CHUNK_SIZE,
    )


def _with_lengths(ids: pa.Array) -> list[pa.Array]:
    return [ids, pc.list_value_length(ids).cast(pa.int64())]


class BpeSplitter:
    """Splits text into the pieces produced by BPE merges, with ties going to the leftmost pair.

    A character that matches no piece is returned on its own.
    """

    def __init__(self, scores: dict[str, float]) -> None:
        self._matcher = ahocorasick.Automaton()
        for piece in scores:
            self._matcher.add_word(piece, (len(piece) - 1, piece))
        self._matcher.make_automaton()
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(
            partial(_is_compatible_pair, scores)
        )
        self._shorter = cache(partial(_longest_prefix, scores))

    def split(self, text: str) -> list[str]:
        """Split a text into BPE pieces."""
        text_length = len(text)
        longest_matches = [*text, ""]
        # Matches are ordered by end position, so the longest match for each start comes last.
        for last_index, (start_offset, piece) in self._matcher.iter(text):
            longest_matches[last_index - start_offset] = piece
        failed_bitset = bytearray(text_length // 8 + 1)
        pieces = [""]
        position = 0
        piece = longest_matches[0]
        while position < text_length:
            end = position + len(piece)
            if not piece:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                position -= len(pieces[-1])
                piece = self._shorter(pieces.pop())
            elif failed_bitset[end >> 3] >> (end & 7) & 1 or not self._compatible(
                pieces[-1], piece
            ):
                piece = self._shorter(piece)
            else:
                pieces.append(piece)
                position, piece = end, longest_matches[end]
        return pieces[1:]


def _longest_prefix(scores: dict[str, float], piece: str) -> str:
    prefix = piece[:-1]
    while len(prefix) > 1 and prefix not in scores:
        prefix = prefix[:-1]
    return prefix


def _is_compatible_pair(scores: dict[str, float], left: str, right: str) -> bool:
    """Return whether running BPE on ``left + right`` reproduces the same two pieces."""
    parts = list(left + right)
    while len(parts) > 1:
        merge_scores = [
            scores.get(first + second, -inf) for first, second in pairwise(parts)
        ]
        if (best_score := max(merge_scores)) == -inf:
            break
        index = merge_scores.index(best_score)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts == ([left, right] if left else [right])


class Codec:
    """Encodes and decodes arrays of texts. Only the model is pickled; the rest is rebuilt.

    There are no reference cycles, so a worker frees all caches as soon as it releases the codec.
    """

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        scores = {}
        piece_ids = {}
        byte_ids = {}
        token_bytes = []
        for token_id, (text, score, piece_type) in enumerate(model.pieces):
            if piece_type is PieceType.NORMAL:
                scores[text], piece_ids[text] = score, token_id
                token_bytes.append(text.encode())
            elif piece_type is PieceType.BYTE:
                byte_ids[byte := int(text[1:-1], 16)] = token_id
                token_bytes.append(bytes([byte]))
            else:
                token_bytes.append(
                    model.unknown_text.encode()
                    if piece_type is PieceType.UNKNOWN
                    else b""
                )
        self._encode_each = partial(
            _encode_each, BpeSplitter(scores), piece_ids, byte_ids
        )
        self._surfaces = pa.array(token_bytes, pa.binary())
        self._kinds = pa.array([piece.kind for piece in model.pieces], pa.uint8())
        self._by_word = not any(map(_CROSS_WORD_PATTERN.search, scores))
        self._wordwise = WordwiseEncoder(self._encode_each)

    def __reduce__(self) -> tuple:
        return type(self), (self._model,)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode non-null texts into lists of token ids."""
        texts = pc.replace_substring(texts.cast(pa.binary()), SPACE_MARK, " ")
        if self._model.leading_space:
            prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(texts, b""), texts, prefixed)
        return (
            self._wordwise(texts)
            if self._by_word
            else self._encode_each(to_python_strings(texts))
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode non-null lists of token ids into texts."""
        ids = id_lists.flatten()
        bounds = offsets(pc.list_value_length(id_lists).to_numpy())
        token_bytes = pa.ListArray.from_arrays(bounds, self._surfaces.take(ids))
        piece_types = self._kinds.take(ids).to_numpy().tobytes()
        rows = zip(
            pc.binary_join(token_bytes, b"").to_pylist(), token_bytes, pairwise(bounds)
        )
        texts = [
            self._text(raw, parts, piece_types[start:end])
            for raw, parts, (start, end) in rows
        ]
        return pa.array(texts, pa.string())

    def _text(self, raw: bytes, token_bytes: pa.ListScalar, piece_types: bytes) -> str:
        if PieceType.CONTROL in piece_types:
            # Decode each segment separately: a UTF-8 character cannot span a control id.
            control_indices = [
                index
                for index, piece_type in enumerate(piece_types)
                if piece_type == PieceType.CONTROL
            ]
            parts = token_bytes.as_py()
            bounds = pairwise([0, *control_indices, len(piece_types)])
            text = "".join(
                _decode_utf8(b"".join(parts[start:end])) for start, end in bounds
            )
        else:
            text = _decode_utf8(raw)
        first_type = next(
            (
                piece_type
                for piece_type in piece_types
                if piece_type != PieceType.CONTROL
            ),
            None,
        )
        strip_leading_space = (
            self._model.leading_space and first_type == PieceType.NORMAL
        )
        return text.removeprefix(" ") if strip_leading_space else text


def _encode_each(
    splitter: BpeSplitter,
    piece_ids: dict[str, int],
    byte_ids: dict[int, int],
    texts: Sequence[str],
) -> pa.Array:
    def encode_text(text: str) -> list[int]:
        ids = []
        for piece in splitter.split(text):
            if (token_id := piece_ids.get(piece)) is None:
                ids += (byte_ids[byte] for byte in piece.encode())
            else:
                ids.append(token_id)
        return ids

    return pa.array([encode_text(text) for text in texts], TOKEN_IDS_TYPE)


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", raw.decode(errors="surrogateescape"))
