"""Detect large clusters of near-duplicate vectors whose members can be linked without pairwise comparison.

Two vectors within half the threshold angle of a common centre are within the threshold angle of each other.
Centres are found in a fixed-size sample. Any cluster the sample misses falls back to pairwise comparison.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.llm.lattice import as_matrix, normalize_rows
from ebbline.plans.materialize import materialize

NO_CLUSTER = 0
SAMPLE_SIZE = 2_048

_MIN_SAMPLED_MEMBERS = 4
# Well above the floating-point error of a cosine, so no pair in a cluster falls below the similarity threshold.
_MARGIN = 1e-9


def assign_dense_clusters(
    nodes: DataFrame, node_count: int, threshold: float, min_cluster_size: int
) -> DataFrame:
    """Add a ``crowd`` column with the cluster id, or ``NO_CLUSTER``, to materialized nodes that have a ``vector``."""
    centres_by_dim = {}
    if node_count >= min_cluster_size:
        sample = (
            nodes.orderBy(F.xxhash64("vector"))
            .limit(SAMPLE_SIZE)
            .toArrow()["vector"]
            .combine_chunks()
        )
        min_cosine = math.sqrt((1 + threshold) / 2) + _MARGIN
        min_samples = max(
            _MIN_SAMPLED_MEMBERS, min_cluster_size * len(sample) / node_count
        )
        dims = sample.value_lengths().to_numpy()
        for dim in np.unique(dims):
            if centres := _find_cluster_centres(
                normalize_rows(as_matrix(sample.filter(dims == dim))),
                min_cosine,
                min_samples,
            ):
                centres_by_dim[dim] = np.array(centres)
    if not centres_by_dim:
        return nodes.withColumn("crowd", F.lit(NO_CLUSTER))

    def get_cluster_ids(vectors: pa.Array) -> pa.Array:
        return _assign_cluster_ids(centres_by_dim, min_cosine, vectors)

    return materialize(
        nodes.withColumn("crowd", F.arrow_udf(get_cluster_ids, "int")("vector"))
    )


def _find_cluster_centres(
    sample: np.ndarray, min_cosine: float, min_samples: float
) -> list[np.ndarray]:
    is_near = sample @ sample.T >= min_cosine
    centres = []
    while (neighbour_counts := is_near.sum(axis=1)).max() >= min_samples:
        centres.append(sample[neighbour_counts.argmax()])
        is_member = is_near[neighbour_counts.argmax()].copy()
        is_near[is_member, :] = is_near[:, is_member] = False
    return centres


def _assign_cluster_ids(
    centres_by_dim: Mapping[int, np.ndarray], min_cosine: float, vectors: pa.ListArray
) -> pa.Array:
    cluster_ids = np.full(len(vectors), NO_CLUSTER, np.int32)
    dims = vectors.value_lengths().to_numpy()
    id_offset = 1
    for dim, centres in centres_by_dim.items():
        if (dim_mask := dims == dim).any():
            is_near = (
                normalize_rows(as_matrix(vectors.filter(dim_mask))) @ centres.T
                >= min_cosine
            )
            cluster_ids[dim_mask] = np.where(
                is_near.any(axis=1), id_offset + is_near.argmax(axis=1), NO_CLUSTER
            )
        id_offset += len(centres)
    return pa.array(cluster_ids)
