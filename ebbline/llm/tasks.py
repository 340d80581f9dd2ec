"""Helpers for applying Python functions to text in Spark tasks, with per-worker model caching and bounded memory."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ebbline.functions.sql import quote

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22


def column(name: str) -> Column:
    """Return the column with this exact name, quoted so that dots are treated literally."""
    return F.col(quote(name))


def text_bytes(name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(column(name).cast("string"), F.lit("")).cast("binary")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to a few MB, unless a limit is already configured.

    Several copies of each batch exist at once across the JVM and Python, all outside the executor's heap.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def broadcast_factory[Built](
    spark: SparkSession, factory: Callable[[], Built]
) -> Callable[[], Built]:
    """Broadcast a factory and return a getter that tasks call to obtain the instance it creates.

    Each Python worker creates the instance lazily and reuses it, including its caches, in later tasks.
    Everything the factory references is broadcast with it and must be bounded in size.
    """
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_instance() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["recipe"])()
        return cache["built"]

    return get_instance


def map_texts(
    spark: SparkSession,
    text_col: Column,
    factory: Callable[[], Callable],
    result_type: str,
) -> Column:
    """Apply the function returned by ``factory`` to each value of a non-null column, using an Arrow UDF."""
    limit_arrow_batch_size(spark)
    get_function = broadcast_factory(spark, factory)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batch(batch: pa.Array) -> pa.Array:
        function = get_function()
        return pa.array([function(text.as_py()) for text in batch], arrow_type)

    return F.arrow_udf(map_batch, spark_type)(text_col)


def split_batch_by_size(
    batch: pa.RecordBatch, row_sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices of a batch whose ``row_sizes`` sum to at most ``limit`` plus the size of one row."""
    starts = find_run_starts(np.cumsum(row_sizes, dtype=np.int64) // limit)
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)
