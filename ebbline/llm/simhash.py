"""SimHash near-duplicate detection, using deletion-variant signatures for an exact Hamming distance search.

When split into ``k // 2 + 1`` segments, two fingerprints within ``k`` bits have a segment that differs in at most
one bit. That segment matches once the differing bit is replaced by a wildcard, so an equi-join on all single-wildcard
variants finds every such pair, which is then verified by its full Hamming distance. If ``k`` is even, the last
segment needs no wildcard: when all the others differ in at least two bits, it must match exactly.
"""

from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.llm.bucket_join import (
    BOTH,
    LEFT,
    RIGHT,
    Tiles,
    join_buckets,
    repartition_for_indexing,
)
from ebbline.llm.components import connected_components, union_sets
from ebbline.llm.rows import ROW_LOCATION_COLUMNS, with_row_locations, exclude_rows_at
from ebbline.llm.tasks import column, map_texts, text_bytes
from ebbline.plans.materialize import materialize

BITS = 64
HASH_SEED = 42

_ENTRY_BYTES = 40
_MAX_SHINGLES_PER_CHUNK = np.iinfo(np.uint16).max
_COMPARISONS_PER_SORTED_ENTRY = 16
# Fibonacci hashing constant (2 ** 64 / golden ratio), which spreads tile ids across all bits of a key.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimHashSettings:
    """Words per shingle, maximum Hamming distance for a match, and tile size (which never affects results)."""

    shingle_words: int = 4
    max_distance: int = 4
    slice_rows: int = 20_000

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.slice_rows < 1
            or not 0 <= self.max_distance < BITS
        ):
            raise ValueError(f"Invalid settings: {self}")


def find_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` (long), ``component_id`` and ``component_size`` of each input row.

    Each connected component of near-duplicates is identified by its smallest document id. Null, empty and blank
    texts have fingerprint 0 and are matched like any other. Texts are never truncated. Duplicate rows each get
    a result. ``component_id`` is null only if every id in the component is null. Other columns are ignored.
    """
    return _connected_components(
        docs.select(column(id_col).alias("id"), text_bytes(text_col).alias("text")),
        settings,
    ).select(
        F.col("rank.id").alias(id_col),
        "fingerprint",
        F.col("first.id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row with the smallest id per ``find_near_duplicates`` component, preserving all columns."""
    rows = with_row_locations(docs, id_col, text_col)
    members = _connected_components(
        rows.select("id", *ROW_LOCATION_COLUMNS, "text"), settings
    )
    return exclude_rows_at(rows, members.filter("rank != first").select("rank.*"))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A-Z is lowercased. A short text forms a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while chunk := b"".join(islice(hashes, _MAX_SHINGLES_PER_CHUNK)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def build_fingerprint_edges(nodes: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Build edges (``node``, ``other``) over distinct fingerprints, with the same connectivity as all matching pairs.

    Each bucket emits a spanning forest of its matching pairs, so the edge count is linear rather than
    quadratic in the number of fingerprints.
    """
    nodes = materialize(nodes)
    nodes = repartition_for_indexing(nodes, nodes.count() * BITS * _ENTRY_BYTES)
    build_index = partial(_segment_signatures, max_distance=settings.max_distance)
    verify = partial(_spanning_edges, max_distance=settings.max_distance)
    return join_buckets(
        nodes,
        build_index,
        ["signature"],
        verify,
        "node long, other long",
        settings.slice_rows,
    )


def _connected_components(texts: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each row's fingerprint, ``rank`` (its non-text columns), component size and minimum rank (``first``)."""
    hasher = partial(fingerprint, shingle_words=settings.shingle_words)
    node = map_texts(texts.sparkSession, F.col("text"), lambda: hasher, "long").alias(
        "node"
    )
    rank = F.struct(
        F.isnull("id").alias("nameless"), *texts.drop("text").columns
    ).alias("rank")
    fingerprints = materialize(texts.select(rank, node))
    components = connected_components(
        build_fingerprint_edges(fingerprints.select("node").distinct(), settings)
    )
    members = fingerprints.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    members = materialize(members)

    component_stats = members.groupBy("component").agg(
        F.min("rank").alias("first"), F.count("*").alias("size")
    )
    # Materializing the aggregate gives it its own shuffle before the join, which lets Spark split a skewed component.
    return members.join(
        materialize(component_stats.filter("size > 1")), "component", "left"
    ).select(
        "rank",
        F.col("node").alias("fingerprint"),
        F.coalesce("first", "rank").alias("first"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
    )


def _segment_signatures(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Emit each fingerprint segment's exact signature and, where a bit may differ, its single-wildcard variants.

    The masked bit determines the join side, so identical segments match only on their exact signature
    instead of again on every wildcard variant.
    """
    num_segments, variants = max_distance // 2 + 1, []
    for low, high in pairwise(
        BITS * segment // num_segments for segment in range(num_segments + 1)
    ):
        wildcard_bits = range(low, high) if high < BITS or max_distance % 2 else ()
        for wildcard in (0, *(1 << bit for bit in wildcard_bits)):
            mask = (1 << high) - (1 << low) - wildcard
            variants.append(
                f"struct({len(variants)}, {low}, {_to_signed_int(mask)}L, {_to_signed_int(wildcard)}L)"
            )
    entries = nodes.selectExpr(
        "node",
        f"inline(array({', '.join(variants)})) AS (variant, low, mask, wildcard)",
    )
    return entries.selectExpr(
        f"shiftleft(shiftrightunsigned(node & mask, low), {len(variants).bit_length()}) | variant AS signature",
        f"CASE WHEN wildcard = 0 THEN {BOTH} WHEN node & wildcard = 0 THEN {LEFT} ELSE {RIGHT} END AS side",
        "node",
    )


def _to_signed_int(bits: int) -> int:
    return int.from_bytes(bits.to_bytes(BITS // 8), signed=True)


class _CandidatePairs(NamedTuple):
    """Indices of entries to compare: each ``left[i]`` with ``right[start[i] : start[i] + count[i]]``."""

    left: np.ndarray
    right: np.ndarray
    start: np.ndarray
    count: np.ndarray


def _spanning_edges(tiles: Tiles, max_distance: int) -> pa.RecordBatch:
    """Build a spanning forest by vectorized comparison of candidates, unioning pairs within ``max_distance``."""
    nodes = tiles.rows["node"].to_numpy()
    bits = nodes.view(np.uint64)
    roots = np.arange(len(nodes))
    for left, right, start, count in _find_candidate_pairs(tiles, bits, max_distance):
        by_count_desc = np.argsort(-count, kind="stable")
        left = left[by_count_desc]
        start = start[by_count_desc]
        left_bits, right_bits = bits[left], bits[right]
        for offset, num_active in enumerate(
            len(left) - np.cumsum(np.bincount(count))[:-1]
        ):
            right_idx = start[:num_active] + offset
            matches = np.flatnonzero(
                np.bitwise_count(left_bits[:num_active] ^ right_bits[right_idx])
                <= max_distance
            )
            union_sets(roots, left[matches], right[right_idx[matches]])
    has_edge = nodes != nodes[roots]
    return pa.record_batch({"node": nodes[has_edge], "other": nodes[roots[has_edge]]})


def _find_candidate_pairs(
    tiles: Tiles, bits: np.ndarray, max_distance: int
) -> list[_CandidatePairs]:
    """Return candidates covering every match in the tiles: all pairs, or a pruned subset if the tiles are large.

    With the bits split round-robin into ``max_distance + 1`` bands, a matching pair agrees on at least one band.
    Unrelated fingerprints rarely do, but a dense cluster may agree on several, making all-pairs comparison cheaper.
    """
    tile_ids = np.repeat(np.arange(len(tiles.start)), tiles.end - tiles.start)
    side = tiles.rows["side"].to_numpy()
    left = np.flatnonzero(side != RIGHT)
    right = np.flatnonzero(side != LEFT)
    num_bands = max_distance + 1
    start = tiles.right_start[tile_ids[left]]
    all_pairs = _CandidatePairs(
        left, np.arange(len(bits)), start, tiles.end[tile_ids[left]] - start
    )
    if all_pairs.count.sum() <= _COMPARISONS_PER_SORTED_ENTRY * num_bands * len(bits):
        return [all_pairs]
    masks = (
        np.uint64(sum(1 << bit for bit in range(band, BITS, num_bands)))
        for band in range(num_bands)
    )
    band_pairs = [
        _match_on_keys(
            left, right, (bits & mask) ^ (tile_ids.astype(np.uint64) * _HASH_MULTIPLIER)
        )
        for mask in masks
    ]
    return (
        band_pairs
        if sum(pairs.count.sum() for pairs in band_pairs) < all_pairs.count.sum()
        else [all_pairs]
    )


def _match_on_keys(
    left: np.ndarray, right: np.ndarray, keys: np.ndarray
) -> _CandidatePairs:
    left, right = left[np.argsort(keys[left])], right[np.argsort(keys[right])]
    start, end = (
        keys[right].searchsorted(keys[left], side) for side in ("left", "right")
    )
    return _CandidatePairs(left, right, start, end - start)
