"""Load the vocabulary and settings from a SentencePiece model file."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Piece types and the field numbers we read, as defined in the public SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2

SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """Pieces, scores and piece types indexed by token id. Pieces use plain spaces instead of ``SPACE_MARK``."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    dummy_prefix: bool = True
    unknown_surface: str = " ⁇ "


def tokenizer_file(name: str) -> Path:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_piece_model(path: str | Path) -> PieceModel:
    """Load a BPE model that uses byte fallback and no text normalisation.

    Raises:
        ValueError: For any other model, since its encoding could not be reproduced exactly.
    """
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    pieces = [
        dict(_iter_protobuf_fields(value))
        for number, value in fields
        if number == _PIECE
    ]
    trainer, normalizer, denormalizer = (
        dict(_iter_protobuf_fields(dict(fields).get(number, b"")))
        for number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    piece_types = tuple(piece.get(_KIND, NORMAL) for piece in pieces)
    error_conditions = {
        "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "maps characters": normalizer.get(_CHARACTER_MAP)
        or denormalizer.get(_CHARACTER_MAP),
        "removes extra spaces": normalizer.get(_SQUEEZE_SPACES, True),
        "does not mark spaces in front": trainer.get(_SPACE_AS_SUFFIX)
        or not normalizer.get(_ESCAPE_SPACES, True),
        "has user-defined or unused pieces": USER_DEFINED in piece_types
        or UNUSED in piece_types,
    }
    if errors := [message for message, failed in error_conditions.items() if failed]:
        raise ValueError(f"The model {path} {' and '.join(errors)}")
    return PieceModel(
        tuple(piece[_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces),
        tuple(struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces),
        piece_types,
        bool(normalizer.get(_DUMMY_PREFIX, True)),
        trainer.get(_UNKNOWN_SURFACE, PieceModel.unknown_surface.encode()).decode(),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a serialized protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (4 if wire_type == 5 else 8, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
