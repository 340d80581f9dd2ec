"""Connected components of a graph whose nodes are 64-bit integers.

The graph is reduced by randomised contraction: each iteration maps every node to the lowest-hashed of itself and
its neighbours, using a new hash. This removes a constant fraction of the nodes on average, so even a path graph
takes O(log n) iterations. Once few enough edges remain, union-find completes the labelling in a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.plans.materialize import materialize

MAX_LINKS_IN_TASK = 500_000


def connected_components(links: DataFrame, iteration: int = 0) -> DataFrame:
    """Return ``node`` and ``component`` for every node with an edge (``node``, ``other``) to another node.

    A component's id is one of its members, not necessarily the smallest. High-degree nodes are safe from skew:
    their neighbours are aggregated before each shuffle, and both sides of every join can be split on a hot key.
    """
    endpoints = [
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    ]
    links = materialize(links.filter("node != other").select(*endpoints).distinct())
    if links.count() <= MAX_LINKS_IN_TASK:
        return links.repartition(1).mapInArrow(
            _label_nodes, "node long, component long"
        )

    neighbours = links.union(links.select("other", "node"))
    ranked = [
        F.struct(
            F.xxhash64(F.lit(iteration), name).alias("rank"), F.col(name).alias("id")
        )
        for name in links.columns
    ]
    leaders = materialize(
        neighbours.groupBy("node").agg(F.min(F.least(*ranked))["id"].alias("leader"))
    )
    partly_contracted = links.join(leaders, "node").selectExpr(
        "other AS node", "leader AS other"
    )
    contracted = partly_contracted.join(leaders, "node").selectExpr(
        "leader AS node", "other"
    )
    leader_components = connected_components(
        contracted, iteration + 1
    ).withColumnRenamed("node", "leader")
    labelled = leaders.join(leader_components, "leader", "left").selectExpr(
        "node", "coalesce(component, leader) AS component"
    )
    return materialize(labelled)


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of ``left[i]`` and ``right[i]`` in place. ``roots`` maps each index to the smallest in its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = np.arange(len(nodes))
        union_sets(roots, *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
