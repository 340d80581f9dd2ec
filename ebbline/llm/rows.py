"""Filter a corpus by row locations computed on narrow tables, without shuffling the corpus.

A row's location is its Parquet file and row index, so null and duplicate ids need no special handling. A set of
locations is broadcast as bitmaps, at most a few bits per row, and applied during the file scan.
"""

import math
from collections.abc import Iterator
from itertools import chain

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.llm.tasks import column, text_bytes
from ebbline.plans import sizing
from ebbline.plans.materialize import materialize, new_scratch_path

ROW_LOCATION_COLUMNS = ("file", "position")

_WORD_BITS = 64
_ROWS_PER_BITMAP = 4_096
# Size of a bitmap and of each of its words in a broadcast hash table, rounded up.
_BITMAP_BYTES, _WORD_BYTES = 128, 12

_BITMAP_NO = f"position DIV {_ROWS_PER_BITMAP} AS bitmap_no"
_WORD_NO = f"int(position % {_ROWS_PER_BITMAP} DIV {_WORD_BITS})"
_IS_MARKED = (
    f"bit_get(coalesce(bitmap[{_WORD_NO}], 0), int(position % {_WORD_BITS})) = 1"
)


def with_row_locations(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return ``ROW_LOCATION_COLUMNS``, ``id``, binary ``text`` and a ``row`` struct of all the original columns.

    Unless the input is just a projection or filter of a Parquet scan, it is first written to shared scratch storage.
    """
    if not _is_parquet_scan(docs):
        scratch_path = new_scratch_path(docs.sparkSession, "corpus")
        docs.write.parquet(scratch_path)
        docs = docs.sparkSession.read.schema(docs.schema).parquet(scratch_path)
    metadata = docs.metadataColumn("_metadata")
    return docs.select(
        F.xxhash64(metadata["file_path"]).alias("file"),
        metadata["row_index"].alias("position"),
        column(id_col).alias("id"),
        text_bytes(text_col).alias("text"),
        F.struct(*map(column, docs.columns)).alias("row"),
    )


def select_rows_at(rows: DataFrame, locations: DataFrame) -> Iterator[DataFrame]:
    """Return the rows at the given locations, in chunks that should be evaluated sequentially."""
    return (
        chunk.filter(_IS_MARKED)
        for chunk in _join_bitmaps_in_chunks(rows, locations, "inner")
    )


def exclude_rows_at(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Drop the rows at the given locations and return the rest with their original columns.

    If this takes multiple chunks (from about 150 million rows), they are written to shared scratch storage.
    """
    chunks = (
        chunk.filter(f"NOT {_IS_MARKED}").select("row.*")
        for chunk in _join_bitmaps_in_chunks(rows, locations, "left")
    )
    first_chunk = next(chunks)
    second_chunk = next(chunks, None)
    if second_chunk is None:
        return first_chunk
    scratch_path = new_scratch_path(rows.sparkSession, "corpus")
    for chunk in chain([first_chunk, second_chunk], chunks):
        chunk.write.mode("append").parquet(scratch_path)
    return rows.sparkSession.read.schema(first_chunk.schema).parquet(scratch_path)


def _join_bitmaps_in_chunks(
    rows: DataFrame, locations: DataFrame, how: str
) -> Iterator[DataFrame]:
    """Join the rows to the location bitmaps, yielding one DataFrame per chunk of files.

    Each chunk scans its own files and is sized so that its bitmaps fit in one broadcast, so no rows are shuffled.
    """
    bitmaps = _build_bitmaps(locations)
    num_chunks = max(
        1,
        math.ceil(
            2
            * _estimate_broadcast_bytes(bitmaps)
            / max(sizing.MAX_BROADCAST_BYTES, _BITMAP_BYTES)
        ),
    )
    for chunk_id in range(num_chunks):
        in_chunk = F.pmod("file", F.lit(num_chunks)) == chunk_id
        yield _with_bitmaps(rows.filter(in_chunk), bitmaps.filter(in_chunk), how)


def _is_parquet_scan(docs: DataFrame) -> bool:
    plan = docs._jdf.queryExecution().analyzed()
    while (
        plan.nodeName() in ("Project", "Filter", "SubqueryAlias")
        and plan.deterministic()
    ):
        plan = plan.child()
    if plan.nodeName() != "LogicalRelation":
        return False
    try:
        return (
            "row_index"
            in docs.select(docs.metadataColumn("_metadata")).schema[0].dataType.names
        )
    except AnalysisException:
        return False


def _build_bitmaps(locations: DataFrame) -> DataFrame:
    """Build a sparse bitmap (non-zero words only) for each file's row ranges that contain any of the locations."""
    bits = locations.selectExpr(
        "file",
        _BITMAP_NO,
        f"{_WORD_NO} AS word_no",
        f"int(position % {_WORD_BITS}) AS bit",
    )
    words = bits.groupBy("file", "bitmap_no", "word_no").agg(
        F.expr("bit_or(shiftleft(1L, bit)) AS word")
    )
    bitmap = F.map_from_entries(F.collect_list(F.struct("word_no", "word"))).alias(
        "bitmap"
    )
    return materialize(words.groupBy("file", "bitmap_no").agg(bitmap))


def _estimate_broadcast_bytes(bitmaps: DataFrame) -> int:
    return (
        bitmaps.agg(F.sum(_BITMAP_BYTES + _WORD_BYTES * F.size("bitmap"))).first()[0]
        or 0
    )


def _with_bitmaps(rows: DataFrame, bitmaps: DataFrame, how: str) -> DataFrame:
    bitmaps = sizing.broadcast_if_small(bitmaps, _estimate_broadcast_bytes(bitmaps))
    return rows.selectExpr("*", _BITMAP_NO).join(bitmaps, ["file", "bitmap_no"], how)
