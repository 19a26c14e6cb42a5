"""Read the pieces, scores and normalisation settings from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

SPACE = "▁"
# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
# Protobuf field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5


class PieceModel(NamedTuple):
    """A parsed SentencePiece model. `pieces`, `scores` and `types` are indexed by piece id."""

    pieces: list[str]
    scores: list[float]
    types: list[int]
    is_bpe: bool
    falls_back_to_bytes: bool
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool
    unknown_surface: str

    def ids_of(self, piece_type: int) -> dict[str, int]:
        """Return a piece-to-id mapping for pieces of the given type."""
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.types[piece_id] == piece_type
        }


def read_piece_model(model_file: str) -> PieceModel:
    """Load a BPE or unigram model, raising `ValueError` for settings the transducer does not support."""
    fields = list(_fields(Path(model_file).read_bytes()))
    entries = [
        dict(_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    ]
    trainer, normaliser = (
        dict(_fields(dict(fields).get(n, b""))) for n in (_TRAINER, _NORMALISER)
    )
    types = [entry.get(_TYPE, NORMAL) for entry in entries]
    pieces = [entry[_TEXT].decode() for entry in entries]
    unsupported = {
        "word or character pieces": trainer.get(_MODEL_TYPE, UNIGRAM)
        not in (UNIGRAM, BPE),
        "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
        "unescaped spaces": not normaliser.get(_ESCAPE_SPACES, True),
        "spaces in user-defined pieces": any(
            piece_type == USER_DEFINED and " " in piece
            for piece, piece_type in zip(pieces, types)
        ),
        "unused pieces": UNUSED in types,
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"Models with {' or '.join(reasons)} are not supported.")
    return PieceModel(
        pieces=pieces,
        scores=[
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ],
        types=types,
        is_bpe=trainer.get(_MODEL_TYPE) == BPE,
        falls_back_to_bytes=bool(trainer.get(_BYTE_FALLBACK)),
        character_map=normaliser.get(_CHARACTER_MAP, b""),
        adds_prefix=bool(normaliser.get(_DUMMY_PREFIX, True)),
        squeezes_spaces=bool(normaliser.get(_SQUEEZE_SPACES, True)),
        unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            length, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value = message[pos : pos + length]
            pos = pos + length
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
