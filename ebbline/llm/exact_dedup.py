"""Exact deduplication that exchanges Golomb-coded fingerprints before shuffling any text.

1. Each partition sorts short fingerprints of its texts and sends them, compressed, to their owners (hash
   buckets). Fingerprints are deduplicated before sending, so a large duplicate group does not skew any owner.
2. Owners reply to each message with a bitmap of the fingerprints they also received from other senders.
3. Rows flagged by neither a bitmap nor their own partition are unique and need no further work.
4. A second scan selects the duplicate candidates. Their texts are deduplicated per batch, shuffled and compared
   byte by byte. No other text is ever shuffled, regardless of corpus size.

Messages are checkpointed together with the rows they represent, so bitmaps stay aligned with those rows after an
executor is lost.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbline.llm import golomb
from ebbline.llm.rows import (
    ROW_LOCATION_COLUMNS,
    with_row_locations,
    select_rows_at,
    exclude_rows_at,
)
from ebbline.llm.tasks import limit_arrow_batch_size, find_run_starts
from ebbline.plans.materialize import materialize

WHITE_SPACE = b" \t\n\v\f\r"


@dataclass(frozen=True)
class ExactDedupSettings:
    """Text normalisation and fingerprint exchange sizing. The sizing options never affect the result.

    Attributes:
        ignored: ASCII characters removed before texts are compared.
        spare_bits: Extra fingerprint bits. About one unique text in ``2 ** spare_bits`` is a false positive.
        rows_per_sender: Number of rows a partition buffers before sending its messages.
        rows_per_owner: Approximate maximum number of fingerprints decoded by one owner.
    """

    ignored: bytes = WHITE_SPACE
    spare_bits: int = 10
    rows_per_sender: int = 250_000
    rows_per_owner: int = 2_000_000


def find_exact_duplicates(
    docs: DataFrame,
    settings: ExactDedupSettings = ExactDedupSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id, ``keep_id``, ``group_size``, ``kept`` and ``sha256`` (of the compared bytes).

    Each duplicate group keeps the row with the most code points, breaking ties by smallest id, nulls last.
    Exactly one row per group is ``kept``, even among identical rows. Null texts are treated as empty, and texts
    of any length are compared in full. Other columns are ignored. The input is read more than once.
    """
    unique, verified = _resolve_duplicates(
        with_row_locations(docs, id_col, text_col), settings
    )
    return unique.unionByName(verified).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", "sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    settings: ExactDedupSettings = ExactDedupSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns."""
    rows = with_row_locations(docs, id_col, text_col)
    _, verified = _resolve_duplicates(rows, settings)
    return exclude_rows_at(rows, verified.filter("NOT kept"))


def mark_duplicate_candidates(
    rows: DataFrame, settings: ExactDedupSettings
) -> DataFrame:
    """Run the fingerprint exchange on rows that have location columns.

    Returns each row's location, id, ``sha256`` and a ``suspect`` flag that marks duplicate candidates.
    """
    limit_arrow_batch_size(rows.sparkSession)
    num_rows = rows.count()
    owners = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_rows / settings.rows_per_owner),
    )
    emit_messages = partial(
        _emit_fingerprint_messages,
        settings=settings,
        owners=owners,
        values=(num_rows // owners + 1) << settings.spare_bits,
    )
    texts = rows.select(*ROW_LOCATION_COLUMNS, "id", "text")
    member_schema = f"{texts.drop('text').schema.toNullable().toDDL()}, sha256 binary"
    messages = texts.mapInArrow(
        emit_messages,
        f"owner long, code binary, copies array<long>, members array<struct<{member_schema}>>",
    )
    messages = materialize(
        messages.withColumn("message", F.monotonically_increasing_id())
    )
    messages_by_owner = messages.select("owner", "message", "code").groupBy("owner")
    replies = messages_by_owner.applyInArrow(
        _build_replies, "message long, bitmap binary"
    )
    messages_with_replies = messages.select("message", "copies", "members").join(
        replies, "message", "left"
    )
    return messages_with_replies.mapInArrow(
        _read_replies, f"{member_schema}, suspect boolean"
    )


def _resolve_duplicates(
    rows: DataFrame, settings: ExactDedupSettings
) -> tuple[DataFrame, DataFrame]:
    """Return separate deduplication results for rows with unique fingerprints and for the verified candidates."""
    marked = materialize(mark_duplicate_candidates(rows, settings))
    unique = marked.filter("NOT suspect").selectExpr(
        *ROW_LOCATION_COLUMNS,
        "id",
        "id AS keep_id",
        "1L AS group_size",
        "true AS kept",
        "sha256",
    )
    chunks = enumerate(select_rows_at(rows, marked.filter("suspect")))
    partial_groups = [
        materialize(_preaggregate_candidates(candidates, chunk_id, settings.ignored))
        for chunk_id, candidates in chunks
    ]
    return unique, _verify_duplicate_groups(reduce(DataFrame.union, partial_groups))


def _preaggregate_candidates(
    candidates: DataFrame, chunk_id: int, ignored: bytes
) -> DataFrame:
    """Group equal texts within each batch under a ``bundle`` id. The member struct sorts the row to keep first."""
    sort_key = "struct(-char_length(CAST(text AS string)) AS shortness, id IS NULL AS nameless, id, file, position)"
    ranked = candidates.selectExpr("text", f"{sort_key} AS member")
    schema = (
        f"text binary, members array<{ranked.schema['member'].dataType.simpleString()}>"
    )
    group_id = F.struct(
        F.lit(chunk_id).alias("portion"),
        F.monotonically_increasing_id().alias("number"),
    )
    return ranked.mapInArrow(
        partial(_group_texts_per_batch, ignored=ignored), schema
    ).withColumn("bundle", group_id)


def _verify_duplicate_groups(partial_groups: DataFrame) -> DataFrame:
    """Merge partial groups by exact text. Texts are shuffled without their members, which are joined back later."""
    text_window = Window.partitionBy("text")
    group_stats = partial_groups.selectExpr(
        "bundle", "text", "size(members) AS size", "array_min(members) AS best"
    ).select(
        "bundle",
        F.unhex(F.sha2("text", 256)).alias("sha256"),
        F.sum("size").over(text_window).alias("group_size"),
        F.min("best").over(text_window).alias("winner"),
    )
    members = (
        partial_groups.drop("text")
        .join(group_stats, "bundle")
        .selectExpr("*", "inline(members)")
    )
    kept_expr = "file = winner.file AND position = winner.position AS kept"
    return members.selectExpr(
        *ROW_LOCATION_COLUMNS,
        "id",
        "winner.id AS keep_id",
        "group_size",
        kept_expr,
        "sha256",
    )


def _emit_fingerprint_messages(
    batches: Iterator[pa.RecordBatch],
    settings: ExactDedupSettings,
    owners: int,
    values: int,
) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in batches:
        digests = [
            hashlib.sha256(text.as_py().translate(None, settings.ignored)).digest()
            for text in batch["text"]
        ]
        # take() copies the rows, so the buffer they share with the texts can be freed.
        members = batch.drop_columns("text").take(np.arange(batch.num_rows))
        buffered.append(members.append_column("sha256", pa.array(digests, pa.binary())))
        if sum(map(len, buffered)) >= settings.rows_per_sender:
            yield _build_fingerprint_messages(
                pa.concat_batches(buffered), owners, values
            )
            buffered = []
    if buffered:
        yield _build_fingerprint_messages(pa.concat_batches(buffered), owners, values)


def _build_fingerprint_messages(
    members: pa.RecordBatch, owners: int, values: int
) -> pa.RecordBatch:
    """Build one row per owner with the encoded fingerprints, their row counts, and the rows in the same order."""
    digest_words = np.frombuffer(
        b"".join(members["sha256"].to_pylist()), "<i8"
    ).reshape(members.num_rows, -1)
    owner_ids = digest_words[:, 0] % owners
    fingerprints = digest_words[:, 1] % values
    order = np.lexsort((fingerprints, owner_ids))
    run_starts = find_run_starts(owner_ids[order], fingerprints[order])
    owner_ids = owner_ids[order[run_starts]]
    fingerprints = fingerprints[order[run_starts]]
    row_offsets = np.append(run_starts, len(order))
    owner_offsets = np.append(find_run_starts(owner_ids), len(owner_ids))
    return pa.record_batch(
        {
            "owner": owner_ids[owner_offsets[:-1]],
            "code": pa.array(
                map(golomb.encode, np.split(fingerprints, owner_offsets[1:-1])),
                pa.binary(),
            ),
            "copies": pa.ListArray.from_arrays(owner_offsets, np.diff(row_offsets)),
            "members": pa.ListArray.from_arrays(
                row_offsets[owner_offsets], members.take(order).to_struct_array()
            ),
        }
    )


def _build_replies(inbox: pa.Table) -> pa.Table:
    messages = [golomb.decode(encoded) for encoded in inbox["code"].to_pylist()]
    _, inverse, sender_counts = np.unique(
        np.concatenate(messages), return_inverse=True, return_counts=True
    )
    duplicate_masks = np.split(
        sender_counts[inverse] > 1,
        np.cumsum([len(message) for message in messages])[:-1],
    )
    return pa.table(
        {
            "message": inbox["message"],
            "bitmap": [np.packbits(mask).tobytes() for mask in duplicate_masks],
        }
    )


def _read_replies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        replies = zip(
            batch["bitmap"].to_pylist(), batch["copies"].value_lengths().to_pylist()
        )
        seen_elsewhere = np.concatenate(
            [
                np.unpackbits(np.frombuffer(bitmap, np.uint8), count=n)
                for bitmap, n in replies
            ]
        )
        copies = batch["copies"].flatten().to_numpy()
        is_candidate = np.repeat((seen_elsewhere == 1) | (copies > 1), copies)
        yield pa.RecordBatch.from_struct_array(
            batch["members"].flatten()
        ).append_column("suspect", pa.array(is_candidate))


def _group_texts_per_batch(
    batches: Iterator[pa.RecordBatch], ignored: bytes
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows_by_text: dict[bytes, list[int]] = {}
        for row, text in enumerate(batch["text"]):
            rows_by_text.setdefault(text.as_py().translate(None, ignored), []).append(
                row
            )
        offsets = np.cumsum([0, *map(len, rows_by_text.values())])
        members = pa.ListArray.from_arrays(
            offsets, batch["member"].take(np.concatenate(list(rows_by_text.values())))
        )
        yield pa.record_batch(
            {"text": pa.array(list(rows_by_text), pa.binary()), "members": members}
        )
