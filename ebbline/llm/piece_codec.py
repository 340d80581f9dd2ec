"""Backtracking encoder and matching decoder for SentencePiece BPE models.

Repeatedly merging the highest-scoring adjacent pair yields the unique piece sequence in which all adjacent pieces
are compatible: re-encoding any pair in isolation returns the same two pieces. The encoder therefore does not need to
run merges over the text. It greedily takes the longest piece compatible with the previous one, and backtracks when
there is none. At most one compatible sequence reaches each position, so failed positions are recorded in a bitfield
and never retried, which keeps the running time linear in the text length.
"""

import math
import re
import struct
from collections.abc import Callable, Hashable, Iterable
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa

from ebbline.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)

_ID_TYPE = np.dtype("<i4")
_CACHED_WORDS = 400_000
_CACHED_PAIRS = 400_000
_MAX_CACHED_WORD_LENGTH = 40
_CONTINUATION_BYTES = slice(0x80, 0xC0)
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")
_NO_MERGE = -math.inf

# One step in merging characters into a piece: (next merge score, first symbol, last symbol).
MergeState = tuple[float, str, str]


class PieceEncoder:
    """Encodes UTF-8 texts as token ids, with bounded caches for repeated words and piece pairs."""

    def __init__(self, model: PieceModel) -> None:
        piece_to_id = {
            piece: i for i, piece in enumerate(model.pieces) if model.kinds[i] == NORMAL
        }
        self._scores = {piece: model.scores[i] for piece, i in piece_to_id.items()}
        self._merges = {
            i: states
            for piece, i in piece_to_id.items()
            if (states := self._merge_states(piece))
        }
        reachable = {piece: i for piece, i in piece_to_id.items() if i in self._merges}

        # Reserve a sentinel id for out-of-vocabulary characters, which are encoded using byte fallback.
        self._foreign = len(model.pieces)
        if any(
            character not in piece_to_id for piece in reachable for character in piece
        ):
            raise ValueError("Every character of a piece must be a piece itself")
        self._lengths = [*map(len, model.pieces), 1]
        self._shorter = [
            *(_longest_proper_prefix(piece, reachable) for piece in model.pieces),
            None,
        ]
        self._packed = [struct.pack("<i", i) for i in range(len(model.pieces))]
        self._bytes = {
            _parse_byte_piece(p): self._packed[i]
            for i, p in enumerate(model.pieces)
            if model.kinds[i] == BYTE
        }
        self._automaton = ahocorasick.Automaton()
        for piece, i in reachable.items():
            self._automaton.add_word(piece, (len(piece) - 1, i))
        self._automaton.make_automaton()

        # Split texts into words at character boundaries whose byte pair occurs in no piece, as no merge can cross them.
        self._parted = np.ones((256, 256), bool)
        self._parted[:, _CONTINUATION_BYTES] = False
        for pair in {pair for piece in reachable for pair in pairwise(piece.encode())}:
            self._parted[pair] = False
        self._prefix = " " if model.dummy_prefix else ""
        self._words = _BoundedCache(
            self._encode_word,
            _CACHED_WORDS,
            lambda word: len(word) <= _MAX_CACHED_WORD_LENGTH,
        )
        self._pairs = _BoundedCache(self._stay_apart, _CACHED_PAIRS, lambda pair: True)

    def encode(self, texts: Iterable[bytes]) -> pa.ListArray:
        """Return the token ids of each text, without BOS or EOS tokens. Words are deduplicated before encoding."""
        normalized = [
            (
                (self._prefix + _decode_utf8(text).replace(SPACE_MARK, " ")).encode()
                if text
                else b""
            )
            for text in texts
        ]
        data = np.frombuffer(b"".join(normalized), np.uint8)
        text_offsets = np.cumsum([0, *map(len, normalized)])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._parted[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()

        encoded_words = list(
            map(
                self._words.__getitem__, words.dictionary.to_numpy(zero_copy_only=False)
            )
        )
        _, byte_offsets, ids = (
            pa.array(encoded_words, pa.large_binary()).take(words.indices).buffers()
        )
        id_offsets = (
            np.frombuffer(byte_offsets, np.int64)[
                word_offsets.searchsorted(text_offsets)
            ]
            // _ID_TYPE.itemsize
        )
        return pa.ListArray.from_arrays(
            id_offsets, np.frombuffer(ids or b"", _ID_TYPE, id_offsets[-1])
        )

    def _encode_word(self, raw: bytes) -> bytes:
        word = _decode_utf8(raw)
        word_length = len(word)
        oov_id = self._foreign
        lengths = self._lengths
        prefix_ids = self._shorter
        compatible = self._pairs
        longest_match = [oov_id] * word_length
        for last_index, (offset, piece_id) in self._automaton.iter(word):
            longest_match[last_index - offset] = piece_id

        failed_positions = bytearray(word_length // 8 + 1)
        piece_ids = []
        previous_id = oov_id
        position = 0
        piece_id = longest_match[0]
        while True:
            end = position + lengths[piece_id]
            if (
                compatible[previous_id << 32 | piece_id]
                and not failed_positions[end >> 3] >> (end & 7) & 1
            ):
                piece_ids.append(piece_id)
                if end == word_length:
                    return self._pack(piece_ids, word)
                previous_id = piece_id
                position = end
                piece_id = longest_match[end]
                continue
            while (piece_id := prefix_ids[piece_id]) is None:
                failed_positions[position >> 3] |= 1 << (position & 7)
                piece_id = piece_ids.pop()
                position -= lengths[piece_id]
                previous_id = piece_ids[-1] if piece_ids else oov_id

    def _pack(self, piece_ids: list[int], word: str) -> bytes:
        if self._foreign not in piece_ids:
            return b"".join([self._packed[piece_id] for piece_id in piece_ids])
        packed, position = [], 0
        for piece_id in piece_ids:
            if piece_id == self._foreign:
                packed += [self._bytes[byte] for byte in word[position].encode()]
            else:
                packed.append(self._packed[piece_id])
            position += self._lengths[piece_id]
        return b"".join(packed)

    def _stay_apart(self, packed_pair: int) -> bool:
        """Replay the merges of two pieces in score order, and return True if none crosses the boundary between them."""
        left_id, right_id = divmod(packed_pair, 1 << 32)
        if self._foreign in (left_id, right_id):
            return True
        left_states = iter(self._merges[left_id])
        right_states = iter(self._merges[right_id])
        (left_score, _, left_symbol), (right_score, right_symbol, _) = next(
            left_states
        ), next(right_states)
        while True:
            # Break score ties in favour of the leftmost merge.
            boundary_score = self._scores.get(left_symbol + right_symbol, _NO_MERGE)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NO_MERGE:
                return True
            if left_score >= right_score:
                left_score, _, left_symbol = next(left_states)
            else:
                right_score, right_symbol, _ = next(right_states)

    def _merge_states(self, piece: str) -> list[MergeState] | None:
        """Return the merge states that build a piece from its characters, or None if merging leaves several pieces."""
        symbols, states = list(piece), []
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, _NO_MERGE)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(scores)) == _NO_MERGE:
                return None
            states.append((best_score, symbols[0], symbols[-1]))
            merge_index = scores.index(best_score)
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]
        return [*states, (_NO_MERGE, piece, piece)]


class PieceDecoder:
    """Decodes token ids back into text."""

    def __init__(self, model: PieceModel) -> None:
        special_surfaces = {UNKNOWN: model.unknown_surface, CONTROL: ""}
        surfaces = [
            (
                bytes([_parse_byte_piece(piece)])
                if kind == BYTE
                else special_surfaces.get(kind, piece).encode()
            )
            for piece, kind in zip(model.pieces, model.kinds)
        ]
        self._surfaces = np.array(surfaces, object)
        self._kinds = np.array(model.kinds, np.int8)
        self._dummy_prefix = model.dummy_prefix

    def decode(self, ids: np.ndarray) -> str | None:
        """Decode token ids, replacing each invalid UTF-8 byte with U+FFFD. Return None if any id is out of range."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._kinds):
            return None
        kinds = self._kinds[ids]
        # Control tokens emit no text, but still terminate a run of byte pieces.
        runs = np.split(ids, np.flatnonzero(kinds == CONTROL))
        text = "".join(
            _decode_utf8(b"".join(self._surfaces[run].tolist())) for run in runs
        )
        if self._dummy_prefix and text and kinds[np.argmax(kinds != CONTROL)] == NORMAL:
            return text.removeprefix(" ")
        return text


class _BoundedCache(dict):
    """Memoizes a single-argument function, evicting all entries when the cache is full."""

    def __init__(
        self,
        function: Callable,
        capacity: int,
        should_cache: Callable[[Hashable], bool],
    ) -> None:
        self._function = function
        self._capacity = capacity
        self._worth_keeping = should_cache

    def __missing__(self, key: Hashable) -> object:
        value = self._function(key)
        if self._worth_keeping(key):
            if len(self) >= self._capacity:
                self.clear()
            self[key] = value
        return value


def _longest_proper_prefix(piece: str, piece_to_id: dict[str, int]) -> int | None:
    return next(
        (
            piece_to_id[piece[:end]]
            for end in range(len(piece) - 1, 0, -1)
            if piece[:end] in piece_to_id
        ),
        None,
    )


def _parse_byte_piece(piece: str) -> int:
    return int(piece.strip("<>"), 16)


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("\ufffd", raw.decode(errors="surrogateescape"))
