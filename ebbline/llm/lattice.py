"""Locality-sensitive hashing (LSH) for cosine similarity using the E8 lattice.

Each unit vector is randomly projected onto blocks of eight coordinates, and each block is decoded to its nearest
lattice point. Within a hash table, these points together identify the vector's cell. E8 cells are more spherical
than grid cells and all have the same 240 neighbour offsets. The neighbours nearest to the vector are probed.

Projections are quantized to binary fractions for which double-precision multiplication and addition are exact, so
every task hashes a vector to the same cells, regardless of batching or linear algebra library.
"""

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa

LATTICE_DIM = 8

_TRIAL_PAIRS = 4_000
_TRIAL_ROUNDS = 4


def _shortest_vectors() -> np.ndarray:
    integer_points = np.array(list(product((-1.0, 0.0, 1.0), repeat=LATTICE_DIM)))
    half_integer_points = np.array(list(product((-0.5, 0.5), repeat=LATTICE_DIM)))
    points = np.vstack([integer_points, half_integer_points])
    return points[((points**2).sum(axis=1) == 2) & (points.sum(axis=1) % 2 == 0)]


NEIGHBOURS = _shortest_vectors()


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix.

    Each row is scaled by a power of two to avoid overflow and underflow when squaring.
    """
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each row, choosing between the best integer and half-integer candidates."""
    integer_points = _nearest_with_even_sum(points)
    half_integer_points = _nearest_with_even_sum(points - 0.5) + 0.5
    integer_is_nearer = ((points - integer_points) ** 2).sum(axis=1) <= (
        (points - half_integer_points) ** 2
    ).sum(axis=1)
    return np.where(integer_is_nearer[:, None], integer_points, half_integer_points)


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_cols = np.abs(points[odd_rows] - rounded[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_cols] += np.where(
        points[odd_rows, max_error_cols] >= rounded[odd_rows, max_error_cols], 1, -1
    )
    return rounded


@dataclass(frozen=True)
class LatticeIndex:
    """Multi-probe LSH with ``tables`` hash tables of ``blocks`` lattices each, probing ``probes`` extra cells.

    ``spread`` is the standard deviation of a projected coordinate, in lattice units. Larger values give finer cells.
    """

    tables: int
    blocks: int
    spread: float
    probes: int
    seed: int

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return cell keys indexed by (vector, table, probe), primary cell first. Rows must be finite and nonzero."""
        unit_vectors = _quantize(normalize_rows(vectors), 20)
        keys = []
        for table in range(self.tables):
            rng = np.random.default_rng([self.seed, table, vectors.shape[1]])
            projection = _quantize(
                rng.normal(
                    0, self.spread, (vectors.shape[1], self.blocks * LATTICE_DIM)
                ),
                16,
            )
            keys.append(
                self._keys(
                    unit_vectors @ projection
                    + _quantize(rng.uniform(0, 2, self.blocks * LATTICE_DIM), 16)
                )
            )
        return np.stack(keys, axis=1)

    def meeting_rate(self, cosine: float) -> float:
        """Estimate the per-table collision probability of two vectors with the given cosine similarity.

        With Gaussian projections this depends only on the angle, so the Monte Carlo estimate needs no input data.
        """
        rng = np.random.default_rng(self.seed)
        shape = (_TRIAL_PAIRS, self.blocks * LATTICE_DIM)
        collision_rates = []
        for _ in range(_TRIAL_ROUNDS):
            points = rng.uniform(0, 2, shape)
            perturbed_points = points + rng.normal(
                0, self.spread * math.sqrt(2 - 2 * cosine), shape
            )
            collision_rates.append(
                cells_collide(self._keys(points), self._keys(perturbed_points)).mean()
            )
        return float(np.mean(collision_rates))

    def _keys(self, projected: np.ndarray) -> np.ndarray:
        """Compute primary and probe keys. Keys are linear in lattice coordinates, so each probe key is one addition."""
        num_vectors = len(projected)
        blocks = projected.reshape(-1, LATTICE_DIM)
        points = nearest_points(blocks)
        coefficients = np.random.default_rng(self.seed).integers(
            0, 2**63, (self.blocks, LATTICE_DIM)
        )
        keys = [
            (2 * points).astype(np.int64).reshape(num_vectors, -1)
            @ coefficients.ravel()
        ]
        key_offsets = (coefficients @ (2 * NEIGHBOURS).astype(np.int64).T).ravel()
        probe_scores = ((blocks - points) @ NEIGHBOURS.T).reshape(num_vectors, -1)
        for _ in range(self.probes):
            nearest = probe_scores.argmax(axis=1)
            keys.append(keys[0] + key_offsets[nearest])
            probe_scores[np.arange(num_vectors), nearest] = -np.inf
        return np.stack(keys, axis=1)


def cells_collide(cells: np.ndarray, other_cells: np.ndarray) -> np.ndarray:
    """Return whether either vector occupies or probes the other's primary cell. The last axis indexes the probes."""
    return (cells[..., :1] == other_cells).any(axis=-1) | (
        cells[..., 1:] == other_cells[..., :1]
    ).any(axis=-1)


def tune_index(
    num_cells: float, cosine: float, recall: float, probes: int, seed: int
) -> LatticeIndex:
    """Build an index with about ``num_cells`` occupied cells per table, and enough tables to reach ``recall`` for
    pairs at exactly the given cosine similarity. More similar pairs have higher recall.
    """
    # Unrelated vectors collide in a block with probability about 1 / (4 pi (spread ** 2 + 1 / 14)) ** 4, where 1 / 14
    # is the variance of a coordinate within a cell. Above roughly 500 cells, adding a block beats using finer cells.
    blocks = max(1, math.ceil(math.log(num_cells, 500)))
    spread = math.sqrt(num_cells ** (1 / (4 * blocks)) / (4 * math.pi) - 1 / 14)
    index = LatticeIndex(1, blocks, spread, probes, seed)
    miss_rate = 1 - index.meeting_rate(cosine)
    if miss_rate == 1:
        raise ValueError(
            f"A cosine of {cosine} is too low to search among {num_cells:.0f} cells"
        )
    return replace(
        index,
        tables=max(2, math.ceil(math.log(1 - recall, miss_rate))) if miss_rate else 2,
    )


def _quantize(values: np.ndarray, bits: int) -> np.ndarray:
    return np.ldexp(np.rint(np.ldexp(values, bits)), -bits)
