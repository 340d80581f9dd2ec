"""A self equi-join of index entries that never materializes the matching pairs.

Entries are shuffled and sorted by key as in a sort-merge join, but each bucket's pairs are compared inside the
task, which emits only a summary. To handle skew, both sides of an oversized bucket are split into slices, and
each pair of slices becomes a separate tile. Every pair is covered, and the tile size bounds task memory.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.sql import with_sql_columns, aliased_columns
from ebbline.llm.tasks import find_run_starts
from ebbline.plans.materialize import materialize
from ebbline.plans.sizing import broadcast_if_small

LEFT, BOTH, RIGHT = 0, 1, 2

_PROBES_PER_SLICE = 64
_ENTRY_BYTES_PER_TASK = 2**27


@dataclass(frozen=True)
class Tiles:
    """A batch of complete, contiguous tiles. Each pairs ``rows[start:left_end]`` with ``rows[right_start:end]``."""

    rows: pa.RecordBatch
    start: np.ndarray
    left_end: np.ndarray
    right_start: np.ndarray
    end: np.ndarray


def repartition_for_indexing(nodes: DataFrame, entry_bytes: int) -> DataFrame:
    """Repartition materialized nodes if needed to fit their much larger index entries, totalling ``entry_bytes``."""
    num_partitions = math.ceil(entry_bytes / _ENTRY_BYTES_PER_TASK)
    return (
        materialize(nodes.repartition(num_partitions, "node"))
        if num_partitions > nodes.rdd.getNumPartitions()
        else nodes
    )


def join_buckets(
    nodes: DataFrame,
    build_index: Callable[[DataFrame], DataFrame],
    join_keys: Sequence[str],
    compare: Callable[[Tiles], pa.RecordBatch],
    schema: str,
    rows_per_slice: int,
) -> DataFrame:
    """Apply ``compare`` to tiles, such that each left-right pair with equal join keys appears in exactly one tile.

    Args:
        nodes: A materialized DataFrame with a unique long ``node`` column.
        build_index: Maps nodes to index entries with ``node``, the integer ``join_keys``, any payload columns,
            and a ``side`` of ``LEFT``, ``RIGHT`` or ``BOTH``.
        join_keys: The columns that identify a bucket.
        compare: Summarises the pairs in a batch of tiles as rows matching ``schema``.
        schema: The output schema.
        rows_per_slice: The approximate maximum number of entries on one side of a tile. Bucket sizes are
            estimated from a sample of the nodes, which affects only load balancing.
    """
    stride = max(1, rows_per_slice // _PROBES_PER_SLICE)
    sampled_entries = build_index(
        nodes.filter(F.pmod(F.xxhash64("node"), F.lit(stride)) == 0)
    )
    slice_counts = {
        "lefts": f"greatest(1, ceil(count_if(side != {RIGHT}) * {stride} / {rows_per_slice}))",
        "rights": f"greatest(1, ceil(count_if(side != {LEFT}) * {stride} / {rows_per_slice}))",
    }
    skewed_buckets = (
        sampled_entries.groupBy(*join_keys)
        .agg(*aliased_columns(slice_counts))
        .filter("lefts > 1 OR rights > 1")
    )
    entries = build_index(nodes)
    tiled = _replicate_to_tiles(
        entries.join(broadcast_if_small(skewed_buckets), list(join_keys), "left")
    )
    tile_keys = [*join_keys, "tile"]

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(compare, _iter_complete_tiles(batches, tile_keys))

    sorted_entries = (
        tiled.select(*entries.columns, "tile")
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys, "side")
    )
    return sorted_entries.mapInArrow(compare_tiles, schema)


def _replicate_to_tiles(entries: DataFrame) -> DataFrame:
    """Replicate left entries across a row, and right entries down a column, of a ``lefts`` by ``rights`` tile grid."""
    with_grid = with_sql_columns(
        entries,
        {
            "grid_row": "pmod(hash(node), lefts)",
            "grid_column": "pmod(hash(node), rights)",
        },
    )
    row_tiles = "sequence(grid_row * rights, (grid_row + 1) * rights - 1)"
    col_tiles = "sequence(grid_column, lefts * rights - 1, rights)"
    tiles = f"CASE side WHEN {LEFT} THEN {row_tiles} WHEN {RIGHT} THEN {col_tiles} ELSE array_union({row_tiles}, {col_tiles}) END"
    side = f"if(tile DIV rights != grid_row, {RIGHT}, if(tile % rights != grid_column, {LEFT}, side))"
    replicated = with_grid.withColumn("tile", F.explode_outer(F.expr(tiles)))
    return with_sql_columns(replicated, {"side": side, "tile": "coalesce(tile, 0)"})


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Tiles]:
    buffered = None
    for batch in batches:
        rows = batch if buffered is None else pa.concat_batches([buffered, batch])
        starts = find_run_starts(*(rows[key].to_numpy() for key in keys))
        if len(starts) > 1:
            yield _find_tile_bounds(rows.slice(0, starts[-1]), starts[:-1])
        buffered = rows.slice(starts[-1])
    if buffered is not None:
        yield _find_tile_bounds(buffered, np.zeros(1, np.int64))


def _find_tile_bounds(rows: pa.RecordBatch, start: np.ndarray) -> Tiles:
    side = rows["side"].to_numpy()
    left_end = start + np.add.reduceat(side != RIGHT, start, dtype=np.int64)
    right_start = start + np.add.reduceat(side == LEFT, start, dtype=np.int64)
    return Tiles(
        rows, start, left_end, right_start, np.append(start[1:], rows.num_rows)
    )
