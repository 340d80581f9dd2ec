"""4-bit quantized sketches that prune most vector pairs at one eighth the size of the original vectors.

Each sketch stores its angular quantization error. The angle between two vectors is at least the angle between their
sketches minus both errors, so filtering on sketches produces no false negatives.
"""

import math

import numpy as np
import pyarrow as pa

from ebbline.llm.lattice import normalize_rows

_MAX_QUANTIZATION_LEVEL = 7
_STEPS_PER_RADIAN = 128
_COSINE_BATCH_SIZE = 2**20


def build_sketches(vectors: np.ndarray) -> pa.Array:
    """Pack each row (must be finite and non-zero) as an angular error byte, rounded up, then two values per byte."""
    levels = np.rint(
        _MAX_QUANTIZATION_LEVEL * vectors / np.abs(vectors).max(axis=1, keepdims=True)
    )
    angle_errors = np.arccos(
        np.minimum(1, (normalize_rows(levels) * normalize_rows(vectors)).sum(axis=1))
    )
    nibbles = (
        np.pad(levels, ((0, 0), (0, levels.shape[1] % 2))) + _MAX_QUANTIZATION_LEVEL
    ).astype(np.uint8)
    error_steps = (angle_errors * _STEPS_PER_RADIAN + 1).astype(np.uint8)
    return pa.array(
        map(
            bytes,
            np.column_stack([error_steps, nibbles[:, ::2] << 4 | nibbles[:, 1::2]]),
        ),
        pa.binary(),
    )


def candidate_mask(
    sketches: pa.Array,
    nodes: np.ndarray,
    left_end: int,
    right_start: int,
    threshold: float,
) -> np.ndarray:
    """Flag rows whose cosine similarity to a different node on the opposite side may reach ``threshold``.

    The left side is ``[:left_end]`` and the right side is ``[right_start:]``.
    """
    packed = np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(
        len(nodes), -1
    )
    angle_errors = packed[:, 0] / _STEPS_PER_RADIAN
    codes = packed[:, 1:]
    unit_vectors = normalize_rows(
        np.hstack([codes >> 4, codes & 15]).astype(np.float32) - _MAX_QUANTIZATION_LEVEL
    )
    max_angles = (
        math.acos(threshold)
        + angle_errors[:left_end]
        + angle_errors[right_start:].max()
    )
    tolerance = (unit_vectors.shape[1] + 8) * np.finfo(np.float32).eps
    min_cosines = (np.cos(np.minimum(math.pi, max_angles)) - tolerance).astype(
        np.float32
    )

    is_candidate = np.zeros(len(nodes), bool)
    batch_size = max(1, _COSINE_BATCH_SIZE // (len(nodes) - right_start))
    for start in range(0, left_end, batch_size):
        batch = slice(start, min(start + batch_size, left_end))
        matches = (
            unit_vectors[batch] @ unit_vectors[right_start:].T
            >= min_cosines[batch, None]
        ) & (nodes[batch, None] != nodes[right_start:])
        is_candidate[batch] |= matches.any(axis=1)
        is_candidate[right_start:] |= matches.any(axis=0)
    return is_candidate
