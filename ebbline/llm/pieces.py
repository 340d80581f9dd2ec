"""Encode text columns to SentencePiece token ids and decode them, without a shuffle."""

from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from ebbline.llm.piece_codec import PieceDecoder, PieceEncoder
from ebbline.llm.piece_model import PieceModel
from ebbline.llm.tasks import (
    column,
    broadcast_factory,
    limit_arrow_batch_size,
    split_batch_by_size,
    text_bytes,
)

_SLICE_SIZE = 2**21


def encode_texts(
    docs: DataFrame,
    model: PieceModel,
    text_col: str = "text",
    ids_col: str = "ids",
    decoded_col: str | None = None,
) -> DataFrame:
    """Replace the text column with token ids, exactly matching the sentencepiece library without BOS or EOS ids.

    If ``decoded_col`` is set, the ids are also decoded in the same pass. Null and empty texts produce no ids,
    and invalid UTF-8 bytes are treated as U+FFFD. Texts are encoded in linear time and never truncated. All rows,
    including duplicates, keep their other columns, except those whose names collide with an output column.
    """
    get_encoder = broadcast_factory(docs.sparkSession, partial(PieceEncoder, model))
    get_decoder = broadcast_factory(docs.sparkSession, partial(PieceDecoder, model))

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = get_encoder().encode(texts.to_pylist())
        return [ids, _decode_lists(get_decoder(), ids)] if decoded_col else [ids]

    output_types = {ids_col: ArrayType(IntegerType())} | (
        {decoded_col: StringType()} if decoded_col else {}
    )
    return _replace_column(docs, text_col, text_bytes(text_col), encode, output_types)


def decode_ids(
    df: DataFrame, model: PieceModel, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Replace the token id column with decoded text, exactly matching the sentencepiece library.

    A null or empty array decodes to an empty string. An array containing a null or out-of-vocabulary id decodes
    to null. Other columns are preserved, except one whose name collides with the output column.
    """
    get_decoder = broadcast_factory(df.sparkSession, partial(PieceDecoder, model))
    id_lists = F.coalesce(column(ids_col), F.array()).cast("array<long>")
    return _replace_column(
        df,
        ids_col,
        id_lists,
        lambda ids: [_decode_lists(get_decoder(), ids)],
        {text_col: StringType()},
    )


def _decode_lists(decoder: PieceDecoder, id_lists: pa.ListArray) -> pa.Array:
    rows = np.split(
        id_lists.flatten().fill_null(-1).to_numpy(),
        np.cumsum(id_lists.value_lengths())[:-1],
    )
    return pa.array([decoder.decode(ids) for ids in rows], pa.string())


def _replace_column(
    df: DataFrame,
    input_col: str,
    values: Column,
    convert: Callable[[pa.Array], list[pa.Array]],
    output_types: Mapping[str, DataType],
) -> DataFrame:
    """Replace a column with the output of ``convert``, in small slices because ids use more memory than text."""
    limit_arrow_batch_size(df.sparkSession)
    passthrough_df = df.drop(input_col, *output_types)
    schema = StructType(
        [
            *passthrough_df.schema,
            *(StructField(*field) for field in output_types.items()),
        ]
    )
    column_names = schema.names

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(batch["values"].type)
                else pc.binary_length
            )
            for chunk in split_batch_by_size(
                batch, length_fn(batch["values"]).to_numpy(), _SLICE_SIZE
            ):
                yield pa.record_batch(
                    [*chunk.columns[:-1], *convert(chunk["values"])], column_names
                )

    passthrough_cols = [
        column(name).alias(f"carried_{i}")
        for i, name in enumerate(passthrough_df.columns)
    ]
    return df.select(*passthrough_cols, values.alias("values")).mapInArrow(
        convert_batches, schema
    )
