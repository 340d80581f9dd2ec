"""Base classes for checkpointed streaming jobs that run continuously or process available data and stop."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ebbline.config import DEFAULT_CONFIG, ChurnConfig
from ebbline.operators.cleaning import clean_lines
from ebbline.schemas import to_ddl
from ebbline.sources.storage import join_path

# Late data is always accepted, so state cannot expire. RocksDB keeps it on disk and off the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in ``folder`` and resumes from there on restart."""

    input_types: Mapping[str, str]

    def __init__(
        self, spark: SparkSession, folder: str, config: ChurnConfig = DEFAULT_CONFIG
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.config = config

    def watch(self, location: str) -> DataFrame:
        """Return a streaming DataFrame of the Parquet files arriving in ``location``."""
        return self.spark.readStream.schema(to_ddl(self.input_types)).parquet(
            str(location), recursiveFileLookup=True
        )

    def start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        """Start processing a stream from any source; ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = self._writer(stream).option(
            "checkpointLocation", self._path("checkpoint")
        )
        with _apply_default_settings(self.spark, _STATE_STORE_SETTINGS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, location: str) -> None:
        """Process the files that have arrived in a folder since the last run, then stop."""
        self.start(self.watch(location), availableNow=True).awaitTermination()

    def compact(self) -> list[str]:
        """Compact the job's tables and return the obsolete folders. Call only while the stream is stopped."""
        return []

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    def _clean(self, lines: DataFrame) -> DataFrame:
        return clean_lines(lines, self.config.excluded_descriptions)

    def _path(self, *parts: str) -> str:
        return join_path(self.folder, *parts)


class MergeJob(StreamJob):
    """A job that merges each micro-batch into stored tables. On restart, Spark replays the uncommitted batch."""

    @abstractmethod
    def _updates(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream into the updates passed to ``apply``."""

    @abstractmethod
    def apply(self, updates: DataFrame) -> None:
        """Merge one micro-batch into the tables. Implementations must be idempotent."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self._updates(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._hand_over)
        )

    def _hand_over(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Stage the micro-batch as Parquet, then read it back and pass it to ``apply``.

        Staging evaluates the batch exactly once, as stateful operators require, and moves it from the stream's
        session to the job's, where adaptive query execution handles skewed joins.
        """
        staging_path = self._path("current_batch")
        batch_df.write.mode("overwrite").parquet(staging_path)
        self.apply(self.spark.read.schema(batch_df.schema).parquet(staging_path))


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings not already set on the session. A streaming query copies them at startup."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
