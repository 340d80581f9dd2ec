"""Near-duplicate embedding detection using E8 lattice buckets and double-precision cosine similarity.

Identical vectors are deduplicated before indexing. In every hash table, a compact sketch of each distinct vector
is shuffled to its home cell and its probed cells. The full vector is shuffled only to cells where the sketch found
a candidate match, and is verified there by matrix multiplication. Each pair is counted only in the first table
where it collides, so tasks emit link counts and a spanning forest instead of pairs. Members of a dense cluster of
near duplicates are compared only with vectors outside it, so the cost of a cluster is linear in its size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.sql import with_sql_columns
from ebbline.llm.bucket_join import (
    BOTH,
    LEFT,
    RIGHT,
    Tiles,
    join_buckets,
    repartition_for_indexing,
)
from ebbline.llm.components import connected_components, union_sets
from ebbline.llm.crowds import NO_CLUSTER, assign_dense_clusters
from ebbline.llm.lattice import LatticeIndex, as_matrix, tune_index, cells_collide
from ebbline.llm.sketches import candidate_mask, build_sketches
from ebbline.llm.tasks import column, split_batch_by_size
from ebbline.plans.materialize import materialize
from ebbline.plans.sizing import broadcast_if_small, size_in_bytes

_CELL_KEYS = ["length", "table", "cell"]
_PROBE_SCHEMA = "length int, table int, cell long, side int"
_MIN_CELLS = 64
_MAX_VALUES_PER_CHUNK = 2**20


@dataclass(frozen=True)
class LatticeSettings:
    """Similarity threshold and tuning parameters for the lattice search.

    Attributes:
        threshold: Minimum cosine similarity for two vectors to be linked.
        recall: Target recall for pairs exactly at the threshold. Determines the number of hash tables.
        probes: Number of neighbouring cells probed per table.
        cell_rows: Target number of unrelated vectors per cell.
        slice_rows: Approximate number of vectors per tile side when an oversized cell is split.
        crowd_rows: Approximate minimum size of a dense cluster, whose members are not compared with each other.
    """

    threshold: float = 0.9
    recall: float = 0.97
    probes: int = 1
    cell_rows: int = 1_000
    slice_rows: int = 8_000
    crowd_rows: int = 4_000
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and self.probes >= 0):
            raise ValueError(f"Invalid settings: {self}")


def find_near_duplicate_vectors(
    df: DataFrame,
    settings: LatticeSettings = LatticeSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each input row's id, ``n_links``, ``component_id`` (the smallest id in its component) and ``kept``.

    Pairs below the threshold are never linked, and identical vectors always are. Vectors that are null, empty or
    all zero, or contain a null or non-finite value, have no links. Vectors of different lengths are never linked.
    Duplicate rows link to each other and get the same result. A null id is used as the component id only if the
    component has no other id. Other columns are ignored, and empty input returns no rows.
    """
    vector_type = (
        "array<float>"
        if dict(df.dtypes)[vector_col] == "array<float>"
        else "array<double>"
    )
    is_valid = "forall(vector, x -> coalesce(abs(x) < double('inf'), false)) AND exists(vector, x -> x != 0)"
    rows = df.select(
        column(id_col).alias("id"), column(vector_col).cast(vector_type).alias("vector")
    ).withColumn(
        "digest",
        F.expr(
            f"CASE WHEN {is_valid} THEN struct(xxhash64(vector) AS low, xxhash64(1, vector) AS high) END"
        ),
    )
    by_digest = rows.filter("digest IS NOT NULL").groupBy("digest")
    nodes = by_digest.agg(
        F.first("vector").alias("vector"),
        F.count("*").alias("copies"),
        F.min("id").alias("first"),
    )
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))

    edges = materialize(
        _find_similarity_edges(nodes.select("node", "copies", "vector"), settings)
    )
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    linked = nodes.join(degrees, "node", "left").join(
        connected_components(edges), "node", "left"
    )
    linked = linked.selectExpr(
        "digest",
        "first",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(component, node) AS component",
    )
    linked = materialize(linked.filter("n_links > 0"))
    component_min_ids = materialize(
        linked.groupBy("component").agg(F.min("first").alias("name"))
    )
    component_id = F.coalesce("name", "id")
    return rows.join(
        linked.join(component_min_ids, "component"), "digest", "left"
    ).select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _find_similarity_edges(nodes: DataFrame, settings: LatticeSettings) -> DataFrame:
    """Return edges from ``node`` to ``other`` in its component, with a partial count of ``links`` to input rows."""
    num_nodes, total_bytes = nodes.agg(F.count("*"), size_in_bytes(nodes)).first()
    num_cells = max(_MIN_CELLS, num_nodes / settings.cell_rows)
    index = tune_index(
        num_cells, settings.threshold, settings.recall, settings.probes, settings.seed
    )
    fanout = index.tables * (1 + index.probes)
    nodes = assign_dense_clusters(
        repartition_for_indexing(nodes, total_bytes * fanout),
        num_nodes,
        settings.threshold,
        settings.crowd_rows,
    )
    clustered = nodes.filter(F.col("crowd") != NO_CLUSTER)
    home_entries = _build_sketch_entries(index, clustered).filter(F.col("side") == BOTH)
    clusters_by_cell = broadcast_if_small(
        home_entries.groupBy(*_CELL_KEYS).agg(F.collect_set("crowd").alias("hosts"))
    )

    def join_cells(
        df: DataFrame, build_entries: Callable, compare: Callable, schema: str
    ) -> DataFrame:
        def build_split_entries(subset: DataFrame) -> DataFrame:
            return _split_cells_by_cluster(
                build_entries(index, subset).join(clusters_by_cell, _CELL_KEYS, "left")
            )

        return join_buckets(
            df,
            build_split_entries,
            [*_CELL_KEYS, "host"],
            compare,
            schema,
            settings.slice_rows,
        )

    screened = join_cells(
        nodes,
        _build_sketch_entries,
        partial(_screen_tiles, settings.threshold),
        "node long, cell long",
    )
    candidate_cells = screened.groupBy("node").agg(
        F.collect_set("cell").alias("hopeful_cells")
    )
    candidates = materialize(nodes.join(broadcast_if_small(candidate_cells), "node"))
    candidates = repartition_for_indexing(
        candidates, candidates.agg(size_in_bytes(candidates)).first()[0] * fanout
    )
    verify = partial(_verify_tiles, index, settings.threshold)
    verified_edges = join_cells(
        candidates, _build_vector_entries, verify, "node long, other long, links long"
    )

    clusters = clustered.groupBy("crowd").agg(
        F.min("node").alias("other"), F.sum("copies").alias("members")
    )
    cluster_edges = clustered.join(broadcast_if_small(clusters), "crowd").selectExpr(
        "node", "other", "members - copies AS links"
    )
    return verified_edges.union(cluster_edges)


def _split_cells_by_cluster(entries: DataFrame) -> DataFrame:
    """Split each cell into buckets by the cluster, if any, of its home entries.

    Entries probe every bucket except that of their own cluster.
    """
    exploded = entries.withColumn(
        "host", F.explode(F.array_append(F.coalesce("hosts", F.array()), NO_CLUSTER))
    )
    filtered = exploded.filter(
        f"host != crowd OR crowd = {NO_CLUSTER} OR side = {BOTH}"
    )
    side_expr = f"CASE WHEN host != crowd THEN {LEFT} WHEN crowd = {NO_CLUSTER} THEN side ELSE {RIGHT} END"
    return with_sql_columns(filtered, {"side": side_expr}).drop("crowd", "hosts")


def _build_sketch_entries(index: LatticeIndex, nodes: DataFrame) -> DataFrame:
    """Build an index entry with the vector's sketch for each of its home and probed cells."""
    iter_entries = partial(_iter_index_entries, index, _replace_vector_with_sketch)
    return nodes.select("node", "crowd", "vector").mapInArrow(
        iter_entries, f"node long, crowd int, sketch binary, {_PROBE_SCHEMA}"
    )


def _build_vector_entries(index: LatticeIndex, suspects: DataFrame) -> DataFrame:
    """Build an index entry with the full vector for each candidate cell in ``hopeful_cells``."""
    entries = suspects.mapInArrow(
        partial(_iter_index_entries, index, lambda rows: rows),
        f"{suspects.schema.toDDL()}, {_PROBE_SCHEMA}",
    )
    return entries.filter("array_contains(hopeful_cells, cell)").drop("hopeful_cells")


def _replace_vector_with_sketch(rows: pa.RecordBatch) -> pa.RecordBatch:
    return rows.drop_columns("vector").append_column(
        "sketch", build_sketches(as_matrix(rows["vector"]))
    )


def _iter_index_entries(
    index: LatticeIndex,
    payload: Callable[[pa.RecordBatch], pa.RecordBatch],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        for length in np.unique(lengths):
            same_length_rows = batch.filter(lengths == length)
            sizes = np.full(
                same_length_rows.num_rows,
                max(length, 64) * index.tables * (1 + index.probes),
            )
            for chunk in split_batch_by_size(
                same_length_rows, sizes, _MAX_VALUES_PER_CHUNK
            ):
                cells = index.cells(as_matrix(chunk["vector"]))
                row, table, probe = np.indices(cells.shape, np.int32).reshape(3, -1)
                side = np.where(probe == 0, BOTH, LEFT).astype(np.int32)
                probe_columns = {
                    "length": np.full(len(row), length),
                    "table": table,
                    "cell": cells.ravel(),
                    "side": side,
                }
                payload_rows = payload(chunk).take(row)
                yield pa.record_batch(
                    dict(zip(payload_rows.schema.names, payload_rows.columns))
                    | probe_columns
                )


def _iter_tiles_with_pairs(
    tiles: Tiles,
) -> Iterator[tuple[int, pa.RecordBatch, int, int]]:
    """Yield the start offset, rows, and tile-relative left end and right start of each tile that contains a pair."""
    for start, left_end, right_start, end in zip(
        tiles.start, tiles.left_end, tiles.right_start, tiles.end
    ):
        if start < left_end and right_start < end and end - start > 1:
            yield start, tiles.rows.slice(
                start, end - start
            ), left_end - start, right_start - start


def _screen_tiles(threshold: float, tiles: Tiles) -> pa.RecordBatch:
    is_candidate = np.zeros(tiles.rows.num_rows, bool)
    for start, tile, *side_bounds in _iter_tiles_with_pairs(tiles):
        is_candidate[start : start + tile.num_rows] = candidate_mask(
            tile["sketch"], tile["node"].to_numpy(), *side_bounds, threshold
        )
    return tiles.rows.select(["node", "cell"]).filter(is_candidate)


def _verify_tiles(
    index: LatticeIndex, threshold: float, tiles: Tiles
) -> pa.RecordBatch:
    nodes = tiles.rows["node"].to_numpy()
    copies = tiles.rows["copies"].to_numpy()
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for start, tile, *side_bounds in _iter_tiles_with_pairs(tiles):
        for left, right in _iter_unique_edges(tile, *side_bounds, index, threshold):
            left, right = left + start, right + start
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            union_sets(roots, left, right)
    has_links = link_counts > 0
    return pa.record_batch(
        {
            "node": nodes[has_links],
            "other": nodes[roots[has_links]],
            "links": link_counts[has_links],
        }
    )


def _iter_unique_edges(
    tile: pa.RecordBatch,
    left_end: int,
    right_start: int,
    index: LatticeIndex,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the linked pairs assigned to this tile, so each pair is counted once across tiles."""
    vectors = as_matrix(tile["vector"])
    nodes = tile["node"].to_numpy()
    table = tile["table"][0].as_py()
    norms = np.sqrt((vectors**2).sum(axis=1))
    prefix_index = replace(index, tables=table + 1)
    cells = np.zeros((len(nodes), prefix_index.tables, 1 + index.probes), np.int64)
    is_hashed = np.zeros(len(nodes), bool)
    chunk_size = max(1, _MAX_VALUES_PER_CHUNK // (len(nodes) - right_start))
    for chunk_start in range(0, left_end, chunk_size):
        chunk = slice(chunk_start, min(chunk_start + chunk_size, left_end))
        cosines = (
            vectors[chunk]
            @ vectors[right_start:].T
            / np.outer(norms[chunk], norms[right_start:])
        )
        left, right = np.nonzero(
            (cosines >= threshold) & (nodes[chunk, None] != nodes[right_start:])
        )
        left = left + chunk_start
        right = right + right_start
        has_match = np.zeros(len(nodes), bool)
        has_match[left] = has_match[right] = True
        if (missing := has_match & ~is_hashed).any():
            cells[missing], is_hashed[missing] = (
                prefix_index.cells(vectors[missing]),
                True,
            )

        collides_in_reverse = (cells[right, table] == cells[left, table, :1]).any(
            axis=1
        )
        keep_mask = ~collides_in_reverse | (nodes[left] < nodes[right])
        left, right = left[keep_mask], right[keep_mask]
        for earlier_table in range(table):
            keep_mask = ~cells_collide(
                cells[left, earlier_table], cells[right, earlier_table]
            )
            left, right = left[keep_mask], right[keep_mask]
        yield left, right
