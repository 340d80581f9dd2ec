"""Reshard a Parquet corpus to new capacities with minimal data movement.

Existing shards are measured in blocks of consecutive rows. A minimum-cost flow determines how many bytes each sends
to each new shard, and whole blocks are assigned to match. Only shards that lose a block are rewritten; shards that
only gain blocks keep their files and get additional ones. No text is shuffled: each task writes the rows it reads
directly to their target shards. The plan has a fixed number of blocks per shard, regardless of the row count.
"""

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbline.llm.flow import Transfer, plan_transfers
from ebbline.llm.tasks import column
from ebbline.plans.sizing import broadcast_if_small
from ebbline.sources.storage import exists, join_path, read_checkpoint, write_checkpoint

ROW_OVERHEAD_BYTES = 8
MANIFEST = "_layout.json"


@dataclass(frozen=True)
class Layout:
    """Storage layout of a corpus. A shard consists of its entries in ``files`` and ``folders``, and may be empty.

    Attributes:
        schema: The corpus schema, in Spark's JSON format.
        shards: The number of shards.
        files: ``(shard, URI)`` pairs for the plain Parquet file that holds each shard's first slots.
        folders: ``(shard, path)`` pairs for directories written by ``reshard``, whose rows store their shard and slot.
    """

    schema: dict
    shards: int
    files: Sequence[tuple[int, str]]
    folders: Sequence[tuple[int, str]] = ()


@dataclass(frozen=True)
class ReshardResult:
    """The new layout, the bytes moved between shards, the bytes written, and the shards that received new files."""

    layout: Layout
    moved_bytes: int
    written_bytes: int
    rewritten: Sequence[int]


class Block(NamedTuple):
    """A range of consecutive rows in a source shard."""

    shard: int
    block: int
    rows: int
    size: int


def file_layout(spark: SparkSession, path: str) -> Layout:
    """Return the layout of a flat Parquet dataset, with one shard per non-empty file, numbered in path order."""
    df = spark.read.option("recursiveFileLookup", True).parquet(path)
    files = sorted(
        row[0]
        for row in df.select(_file_metadata(df)["file_path"]).distinct().collect()
    )
    return Layout(df.schema.jsonValue(), len(files), list(enumerate(files)))


def load_layout(spark: SparkSession, directory: str) -> Layout:
    """Load the layout from the manifest that a completed ``reshard`` wrote to the directory."""
    manifest = read_checkpoint(spark, join_path(directory, MANIFEST))
    if manifest is None:
        raise FileNotFoundError(f"No resharding was finished in {directory}")
    files, folders = (list(map(tuple, manifest[key])) for key in ("files", "folders"))
    return Layout(manifest["schema"], manifest["shards"], files, folders)


def read_shards(
    spark: SparkSession,
    layout: Layout,
    shard_filter: Callable[[int], bool] = lambda shard: True,
) -> DataFrame:
    """Read shards as ``shard``, ``slot`` (contiguous from 0 per shard) and a ``row`` struct of the corpus columns."""
    schema = StructType.fromJson(layout.schema)
    row_struct = F.struct(*map(column, schema.names)).alias("row")
    location_col = _unused_name("place", schema)
    stored_schema = StructType([*schema]).add(
        location_col, StructType.fromDDL("shard int, slot long")
    )
    folders = [folder for shard, folder in layout.folders if shard_filter(shard)]
    resharded_df = _read(spark, stored_schema, folders).select(
        f"{location_col}.*", row_struct
    )
    shard_by_uri = {uri: shard for shard, uri in layout.files if shard_filter(shard)}
    if not shard_by_uri:
        return resharded_df
    original_df = _read(spark, schema, list(map(unquote, shard_by_uri)))
    metadata = _file_metadata(original_df)
    indexed_df = original_df.select(
        metadata["file_path"].alias("uri"),
        metadata["row_index"].alias("slot"),
        row_struct,
    )
    lookup_df = _create_plan_df(
        spark,
        {"uri": list(shard_by_uri), "shard": list(shard_by_uri.values())},
        "uri string, shard int",
    )
    return resharded_df.unionByName(indexed_df.join(lookup_df, "uri").drop("uri"))


def text_size(text_col: str = "text") -> Column:
    """Return the standard size of a ``read_shards`` row: its text's UTF-8 bytes (0 if null) plus a fixed overhead."""
    return (
        F.coalesce(F.octet_length(F.col("row")[text_col]), F.lit(0)).cast("long")
        + ROW_OVERHEAD_BYTES
    )


def reshard(
    spark: SparkSession,
    old_layout: Layout,
    capacities: Sequence[float],
    output_dir: str,
    slack: float = 0.0,
    blocks_per_shard: int = 256,
    zone_of: Callable[[int], Hashable] = lambda shard: 0,
    text_col: str = "text",
) -> ReshardResult:
    """Reshard a corpus, writing the changed data and the new layout to ``output_dir``, which must not exist.

    Every row, including duplicates and rows with nulls, ends up in exactly one shard with all its columns.
    Texts are never split, so one that exceeds a capacity overfills its shard. An empty corpus produces empty
    shards. Existing files are never modified or deleted: shards that lose no blocks reuse them, and the old
    layout remains valid if the job is interrupted.

    Args:
        capacities: The relative capacity of each new shard.
        slack: The fraction by which a shard may exceed its target size, which reduces data movement.
        blocks_per_shard: The planning granularity. Shards end up within about one block of their target size.
        zone_of: Maps a shard number to its rack or region. Data stays within its zone where possible.
    """
    if not capacities or min(capacities) < 0 or not sum(capacities) or slack < 0:
        raise ValueError(
            "Capacities and slack must not be negative, and some capacity must be positive"
        )
    if exists(spark, output_dir):
        raise FileExistsError(output_dir)
    rows_per_block = max(
        1,
        math.ceil(
            read_shards(spark, old_layout).count()
            / (blocks_per_shard * len(capacities))
        ),
    )
    block_id = F.expr(f"slot DIV {rows_per_block}").alias("block")
    block_stats = (
        read_shards(spark, old_layout)
        .groupBy("shard", block_id)
        .agg(F.count("*"), F.sum(text_size(text_col)))
    )
    blocks = sorted(Block(*row) for row in block_stats.collect())

    sizes = [0] * old_layout.shards
    for block in blocks:
        sizes[block.shard] += block.size
    assignments = assign_blocks(
        blocks,
        plan_transfers(
            sizes, _capacities_to_bytes(capacities, sum(sizes), slack), zone_of
        ),
    )
    moved = [block for block in blocks if assignments[block] != block.shard]
    donors = {block.shard for block in moved}
    rewritten = [block for block in blocks if block.shard in donors]

    schema = StructType.fromJson(old_layout.schema)
    partition_col = _unused_name("shard", schema)
    location_col = _unused_name("place", schema)
    if rewritten:
        donor_df = read_shards(spark, old_layout, donors.__contains__).select(
            "*", block_id
        )
        assigned_df = donor_df.join(
            _build_block_placements(spark, assignments), ["shard", "block"]
        )
        new_location = F.expr(
            f"struct(home AS shard, first_slot + slot % {rows_per_block} AS slot) AS {location_col}"
        )
        assigned_df.select(
            "row.*", new_location, F.col("home").alias(partition_col)
        ).write.partitionBy(partition_col).parquet(output_dir)

    written_shards = sorted({assignments[block] for block in rewritten})
    files, folders = (
        [(shard, path) for shard, path in entries if shard not in donors]
        for entries in (old_layout.files, old_layout.folders)
    )
    folders += [
        (shard, join_path(output_dir, f"{partition_col}={shard}"))
        for shard in written_shards
    ]
    new_layout = Layout(old_layout.schema, len(capacities), files, sorted(folders))
    write_checkpoint(spark, join_path(output_dir, MANIFEST), asdict(new_layout))
    return ReshardResult(
        new_layout,
        sum(block.size for block in moved),
        sum(block.size for block in rewritten),
        written_shards,
    )


def assign_blocks(
    blocks: Sequence[Block], transfers: Sequence[Transfer]
) -> dict[Block, int]:
    """Greedily assign each donor's blocks, largest first, to the receiving shard with the largest byte deficit.

    A receiver's surplus or deficit carries over from one donor to the next, so rounding errors do not accumulate.
    """
    blocks_by_shard = defaultdict(list)
    transfers_by_donor = defaultdict(list)
    for block in sorted(blocks, key=lambda block: -block.size):
        blocks_by_shard[block.shard].append(block)
    for transfer in transfers:
        transfers_by_donor[transfer.donor].append(transfer)
    assignments, surplus = {}, Counter()
    for donor, outgoing in transfers_by_donor.items():
        receiver_heap = [
            (surplus[t.receiver] - t.size, t.receiver != donor, t.receiver)
            for t in outgoing
        ]
        heapq.heapify(receiver_heap)
        for block in blocks_by_shard[donor]:
            balance, is_move, assignments[block] = receiver_heap[0]
            heapq.heapreplace(
                receiver_heap, (balance + block.size, is_move, assignments[block])
            )
        for balance, _, receiver in receiver_heap:
            surplus[receiver] = balance
    return assignments


def _capacities_to_bytes(
    capacities: Sequence[float], total_bytes: int, slack: float
) -> list[int]:
    prefix_sums = list(accumulate(map(Fraction, capacities), initial=0))
    boundaries = [
        math.ceil(total_bytes * (1 + Fraction(slack)) * prefix / prefix_sums[-1])
        for prefix in prefix_sums
    ]
    return [high - low for low, high in pairwise(boundaries)]


def _build_block_placements(
    spark: SparkSession, assignments: dict[Block, int]
) -> DataFrame:
    """Return each block's target shard and starting slot. Unmoved blocks come first, in their original order."""
    blocks = sorted(
        assignments, key=lambda block: (assignments[block] != block.shard, block)
    )
    next_slot, first_slots = Counter(), []
    for block in blocks:
        first_slots.append(next_slot[assignments[block]])
        next_slot[assignments[block]] += block.rows
    columns = {
        "shard": [block.shard for block in blocks],
        "block": [block.block for block in blocks],
        "home": [assignments[block] for block in blocks],
        "first_slot": first_slots,
    }
    return _create_plan_df(
        spark, columns, "shard int, block long, home int, first_slot long"
    )


def _create_plan_df(
    spark: SparkSession, columns: dict[str, list], schema: str
) -> DataFrame:
    table = pa.table(columns)
    return broadcast_if_small(spark.createDataFrame(table, schema), table.nbytes)


def _read(spark: SparkSession, schema: StructType, paths: Sequence[str]) -> DataFrame:
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def _file_metadata(df: DataFrame) -> Column:
    return df.metadataColumn("_metadata")


def _unused_name(name: str, schema: StructType) -> str:
    while name in map(str.lower, schema.names):
        name += "_"
    return name
