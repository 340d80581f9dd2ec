"""Golomb-Rice coding of sorted non-negative integers.

Each delta between consecutive values is divided by a power of two near the mean delta. The remainder is stored in
binary and the quotient in unary, which takes about log2(mean delta) + 1.5 bits per value. All remainders are
stored before all quotients, so both can be decoded with vectorised operations.
"""

import struct

import numpy as np

_HEADER = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Encode an int64 array sorted in ascending order."""
    deltas = np.diff(values, prepend=0)
    bit_width = max(0, int(deltas.sum() // max(1, len(deltas))).bit_length() - 1)
    remainders = ((deltas[:, None] >> np.arange(bit_width)) & 1).astype(np.uint8)
    unary_lengths = (deltas >> bit_width) + 1
    quotients = np.zeros(unary_lengths.sum(), np.uint8)
    quotients[np.cumsum(unary_lengths) - 1] = 1
    return (
        struct.pack(_HEADER, len(deltas), bit_width)
        + np.packbits(np.append(remainders, quotients)).tobytes()
    )


def decode(encoded: bytes) -> np.ndarray:
    """Decode the output of ``encode`` back into the original array."""
    count, bit_width = struct.unpack_from(_HEADER, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER))
    )
    remainders = bits[: count * bit_width].reshape(count, bit_width) @ (
        1 << np.arange(bit_width)
    )
    quotients = np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    return np.cumsum((quotients << bit_width) + remainders)
