"""Read the vocabulary from a SentencePiece BPE model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path
from typing import NamedTuple

# The character that represents a space inside pieces.
SPACE_MARK = "▁"

# Field numbers of the model file's protocol buffer messages.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_TEXT = 44
_CHARACTER_MAP = 2
_LEADING_SPACE = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5
_MERGE_TYPE = 2


class PieceType(IntEnum):
    """The SentencePiece type of a vocabulary entry."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry, with spaces unescaped. Pieces with higher scores are merged first."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """The pieces in id order, whether to prepend a space, and the decoded text of unknown ids."""

    pieces: tuple[Piece, ...]
    leading_space: bool = True
    unknown_text: str = " ⁇ "

    @classmethod
    def read(cls, path: str) -> PieceModel:
        """Read a lossless BPE model: one with byte fallback and no input normalisation.

        Any other model raises ``ValueError`` rather than producing approximate encodings.
        """
        content = Path(path).read_bytes()
        sections = dict(_fields(content))
        entries = (
            dict(_fields(value))
            for field_number, value in _fields(content)
            if field_number == _PIECES
        )
        pieces = tuple(
            Piece(
                entry[_TEXT].decode().replace(SPACE_MARK, " "),
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0],
                PieceType(entry.get(_KIND, PieceType.NORMAL)),
            )
            for entry in entries
        )
        trainer, normalizer, denormalizer = (
            dict(_fields(sections.get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        piece_types = {piece.kind for piece in pieces}
        error_conditions = {
            "is not of the merge type": trainer.get(_MODEL_TYPE) != _MERGE_TYPE,
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "puts spaces at the end of pieces": trainer.get(_SPACE_AS_SUFFIX),
            "maps characters": normalizer.get(_CHARACTER_MAP)
            or denormalizer.get(_CHARACTER_MAP),
            "removes extra spaces": normalizer.get(_SQUEEZE_SPACES, True),
            "leaves spaces unmarked": not normalizer.get(_MARK_SPACES, True),
            "has user-defined or unused pieces": piece_types
            & {PieceType.USER_DEFINED, PieceType.UNUSED},
        }
        if errors := [
            message for message, failed in error_conditions.items() if failed
        ]:
            raise ValueError(f"{path} {' and '.join(errors)}")
        unknown_text = trainer.get(_UNKNOWN_TEXT, cls.unknown_text.encode()).decode()
        return cls(pieces, bool(normalizer.get(_LEADING_SPACE, True)), unknown_text)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, raw value) for each field of a protocol buffer message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            size = {1: 8, 5: 4}.get(wire_type)
            if size is None:
                size, position = _read_varint(message, position)
            value = message[position : position + size]
            position = position + size
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value |= (message[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | message[position] << shift, position + 1
