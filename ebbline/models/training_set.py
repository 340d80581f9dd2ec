"""Temporal splits of the feature table, with preprocessing fitted on the training split only."""

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.errors import NotEnoughDataError
from ebbline.models.preparation import FEATURE_VECTOR, Preparation
from ebbline.plans.materialize import materialize
from ebbline.schemas import FEATURE_COLUMNS, FEATURE_KEYS, LABEL, require_columns

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")

# Training scans the data hundreds of times, so tasks must be large enough to offset scheduling overhead. Use one task
# per MIN_ROWS_PER_TASK rows, up to SMALL_FIT_TASKS tasks, and add more only to stay within MAX_ROWS_PER_TASK.
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 500_000
SMALL_FIT_TASKS = 32


@dataclass(frozen=True)
class WindowSize:
    """Row and churner counts for one window."""

    rows: int
    churners: int

    @property
    def has_both_classes(self) -> bool:
        """Whether both label classes are present, as required to fit a classifier."""
        return 0 < self.churners < self.rows

    def require_both_classes(self) -> None:
        """Raise ``NotEnoughDataError`` unless there are both churners and non-churners."""
        if not self.has_both_classes:
            raise NotEnoughDataError(
                f"All {self.rows} training rows have the same label"
            )


def sum_window_sizes(sizes: Iterable[WindowSize]) -> WindowSize:
    """Sum row and churner counts across windows."""
    sizes = list(sizes)
    return WindowSize(
        sum(size.rows for size in sizes), sum(size.churners for size in sizes)
    )


def window_sizes(features: DataFrame) -> dict[int, WindowSize]:
    """Return row and churner counts for each non-empty window."""
    counts = features.groupBy("window_id").agg(F.count("*"), F.sum(LABEL)).collect()
    return {
        window_id: WindowSize(row_count, churner_count)
        for window_id, row_count, churner_count in sorted(counts)
    }


def temporal_split(features: DataFrame, target_window: int | None = None) -> DataFrame:
    """Add ``split_name``: test for the target window, validation for the previous one, train for earlier ones.

    The target defaults to the last window. Later windows are dropped.
    """
    if target_window is None:
        target_window = features.agg(F.max("window_id")).first()[0]
    window_offset = F.lit(target_window) - F.col("window_id")
    split_name = (
        F.when(window_offset == 0, TEST)
        .when(window_offset == 1, VALIDATION)
        .otherwise(TRAIN)
    )
    return features.filter(F.col("window_id") <= F.lit(target_window)).withColumn(
        "split_name", split_name
    )


def repartition_for_training(rows: DataFrame, row_count: int) -> DataFrame:
    """Repartition feature rows evenly, sort them by key within partitions and checkpoint the result.

    MLlib samples per partition, so partitioning depends only on the data, never on the cluster. A seeded
    fit is then reproducible on any number of cores, and a lost executor's partitions are simply re-read.
    """
    base_partitions = min(SMALL_FIT_TASKS, math.ceil(row_count / MIN_ROWS_PER_TASK))
    num_partitions = max(base_partitions, math.ceil(row_count / MAX_ROWS_PER_TASK))
    return materialize(
        rows.repartition(num_partitions, *FEATURE_KEYS).sortWithinPartitions(
            *FEATURE_KEYS
        )
    )


def fit_pipeline(
    features: DataFrame, size: WindowSize, classifier: Estimator
) -> PipelineModel:
    """Fit an encoder, a scaler and the classifier on all rows of the given clipped features."""
    size.require_both_classes()
    preparation = Preparation.fit(features)
    train_df = preparation.transform(features).select(
        *FEATURE_KEYS, FEATURE_VECTOR, LABEL
    )
    return preparation.followed_by(
        classifier.fit(repartition_for_training(train_df, size.rows))
    )


@dataclass(frozen=True)
class TimeSplit:
    """Feature rows assigned to non-empty train, validation and test splits."""

    rows: DataFrame
    train_size: WindowSize

    @classmethod
    def of(cls, features: DataFrame, target_window: int | None = None) -> "TimeSplit":
        """Apply ``temporal_split``, raising a ``NotEnoughDataError`` that lists any empty splits."""
        require_columns(features, FEATURE_COLUMNS, "the feature table")
        sizes = window_sizes(features)
        target = max(sizes, default=0) if target_window is None else target_window
        train_sizes = [
            size for window_id, size in sizes.items() if window_id < target - 1
        ]
        has_rows = {
            TRAIN: bool(train_sizes),
            VALIDATION: target - 1 in sizes,
            TEST: target in sizes,
        }
        if empty_splits := [name for name in SPLITS if not has_rows[name]]:
            raise NotEnoughDataError(
                f"Empty split(s) for target window {target}: {', '.join(empty_splits)}. Windows with rows: {list(sizes)}"
            )
        return cls(temporal_split(features, target), sum_window_sizes(train_sizes))

    def split(self, *names: str) -> DataFrame:
        """Return the rows of the named splits."""
        return self.rows.filter(F.col("split_name").isin(*names))


@dataclass(frozen=True)
class TrainingSet:
    """A split feature table and the preprocessing fitted on its training split."""

    features: TimeSplit
    preparation: Preparation

    @classmethod
    def build(
        cls, features: DataFrame, target_window: int | None = None
    ) -> "TrainingSet":
        """Split a stored or materialized table of clipped features and fit the preprocessing."""
        time_split = TimeSplit.of(features, target_window)
        return cls(time_split, Preparation.fit(time_split.split(TRAIN)))

    @property
    def train_size(self) -> WindowSize:
        """Total row and churner counts across all training windows."""
        return self.features.train_size

    def split(self, *names: str) -> DataFrame:
        """Return the keys, split name, feature vector and label of the rows in the named splits."""
        prepared = self.preparation.transform(self.features.split(*names))
        return prepared.select(*FEATURE_KEYS, "split_name", FEATURE_VECTOR, LABEL)

    def fitting_rows(self) -> DataFrame:
        """Return the training rows repartitioned for fitting. Raises ``NotEnoughDataError`` if they have one class."""
        self.train_size.require_both_classes()
        return repartition_for_training(self.split(TRAIN), self.train_size.rows)
