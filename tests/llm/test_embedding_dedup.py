"""Tests for embedding deduplication with lattice hashing, checked against all-pairs cosine similarity."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbline.llm.crowds import NO_CLUSTER, assign_dense_clusters
from ebbline.llm.embedding_dedup import LatticeSettings, find_near_duplicate_vectors
from ebbline.llm.lattice import NEIGHBOURS, tune_index, nearest_points
from ebbline.llm.sketches import candidate_mask, build_sketches
from tests.building import NAN, table
from tests.comparing import assert_same_rows
from tests.llm.corpus import reference_connected_components

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def search(spark, vectors: np.ndarray, settings: LatticeSettings):
    result = find_near_duplicate_vectors(
        table(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA), settings
    )
    return (
        result.toPandas().sort_values("vec_id"),
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= settings.threshold,
    )


def test_points_decode_to_the_nearest_lattice_point():
    points = np.random.default_rng(1).normal(0, 3, (2_000, 8))
    decoded = nearest_points(points)
    assert len(NEIGHBOURS) == 240
    assert (decoded.sum(axis=1) % 2 == 0).all() and (
        decoded % 1 == decoded[:, :1] % 1
    ).all()
    assert ((points - decoded) @ NEIGHBOURS.T <= 1).all()


def test_cell_assignment_is_independent_of_batching():
    vectors = np.random.default_rng(2).normal(size=(50, 33))
    index = tune_index(1e5, 0.9, 0.9, 3, 42)
    assert (
        index.cells(vectors)
        == np.vstack([index.cells(vector[None]) for vector in vectors])
    ).all()


@pytest.mark.parametrize("length", [2, 3, 64, 769])
@pytest.mark.parametrize("threshold", [0.3, 0.9, 0.9999])
def test_sketch_filter_keeps_all_pairs_at_threshold_despite_outliers(length, threshold):
    rng = np.random.default_rng(6)
    base = normalize_vectors(
        np.vstack([rng.normal(size=(100, length)), rng.standard_cauchy((100, length))])
    )
    for pair in np.stack([base, make_vectors_at_cosine(base, threshold, rng)], axis=1):
        assert candidate_mask(build_sketches(pair), np.arange(2), 1, 1, threshold).all()


def test_sketch_filter_excludes_unrelated_vectors_and_self_matches():
    rng = np.random.default_rng(7)
    base = normalize_vectors(rng.normal(size=(1_500, 64)))
    sketches = build_sketches(
        np.vstack([base, make_vectors_at_cosine(base[:2], 0.9, rng)])
    )
    assert len(sketches[0].as_py()) == 33
    assert np.flatnonzero(
        candidate_mask(sketches, np.arange(1_502), 1_502, 0, 0.9)
    ).tolist() == [0, 1, 1_500, 1_501]


@pytest.mark.parametrize(
    "cell_rows",
    [1_000, 0.05],
    ids=["few cells", "as many cells as for 70 million vectors"],
)
def test_high_recall_and_no_false_positives_near_threshold(spark, cell_rows):
    rng = np.random.default_rng(3)
    base = normalize_vectors(rng.normal(size=(1_200, 64)))
    vectors = np.vstack(
        [
            base,
            5 * make_vectors_at_cosine(base, 0.900001, rng),
            make_vectors_at_cosine(base, 0.899999, rng),
        ]
    )
    result, adjacency = search(spark, vectors, LatticeSettings(cell_rows=cell_rows))
    assert (result.n_links <= adjacency.sum(axis=1) - 1).all()
    assert result.n_links.sum() >= 0.93 * (adjacency.sum() - len(vectors))


@pytest.mark.parametrize("slice_rows", [8_000, 16])
def test_edges_in_dense_cluster_are_counted_once(spark, slice_rows):
    rng = np.random.default_rng(4)
    base = normalize_vectors(rng.normal(size=(100, 16)))
    cluster = make_vectors_at_cosine(np.repeat(base[:1], 120, axis=0), 0.95, rng)
    vectors = np.vstack([base, cluster, cluster[:10], base[5:9], 3 * base[5:7]])
    result, adjacency = search(
        spark,
        vectors,
        LatticeSettings(recall=0.999999, probes=2, slice_rows=slice_rows),
    )
    assert result.n_links.tolist() == (adjacency.sum(axis=1) - 1).tolist()
    assert result.component_id.tolist() == reference_connected_components(
        len(vectors), zip(*np.nonzero(adjacency))
    )
    assert (result.kept == (result.vec_id == result.component_id)).all()


def test_finds_edges_within_and_between_dense_clusters_and_to_unclustered_vectors(
    spark,
):
    rng = np.random.default_rng(5)
    base = normalize_vectors(rng.normal(size=(50, 16)))
    centres = np.repeat(
        np.vstack([base[:1], make_vectors_at_cosine(base[:1], 0.91, rng)]), 50, axis=0
    )
    clusters = make_vectors_at_cosine(centres, 0.995, rng)
    vectors = np.vstack(
        [
            clusters,
            clusters[:5],
            make_vectors_at_cosine(centres[::3], 0.91, rng),
            base[1:],
        ]
    )
    nodes = table(
        spark, [(vector,) for vector in vectors.tolist()], "vector array<double>"
    )
    sizes = dict(
        assign_dense_clusters(nodes, len(vectors), 0.9, 30)
        .groupBy("crowd")
        .count()
        .collect()
    )
    assert sizes == {1: 55, 2: 50, NO_CLUSTER: len(vectors) - 105}

    result, adjacency = search(
        spark, vectors, LatticeSettings(recall=0.999999, slice_rows=16, crowd_rows=30)
    )
    assert result.n_links.tolist() == (adjacency.sum(axis=1) - 1).tolist()
    assert result.component_id.tolist() == reference_connected_components(
        len(vectors), zip(*np.nonzero(adjacency))
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, float("inf")],
    ] * 2
    valid_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (None, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
    ]
    vectors = table(
        spark,
        [*enumerate(invalid_vectors), *valid_rows, (None, [1.0] * 5_000)],
        VECTOR_SCHEMA,
    )
    result = find_near_duplicate_vectors(
        vectors.withColumns(dict.fromkeys(["id", "vector", "node", "kept"], F.lit(1)))
    )
    duplicate_rows = [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (None, 3, 20, False),
        (21, 3, 20, False),
    ]
    assert_same_rows(
        result, [(n, 0, n, True) for n in (*range(12), 22, None)] + duplicate_rows
    )
