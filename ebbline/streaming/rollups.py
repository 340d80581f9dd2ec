"""Streaming jobs that update the daily table from the live feed, along with the labels and scores derived from it.

State is held in a ``DailyStore``, which deduplicates on ``line_id``, so none of the jobs uses Spark's state store.
"""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.config import DEFAULT_CONFIG, ChurnConfig
from ebbline.jobs.daily_store import ARRIVAL_TYPES, DailyStore
from ebbline.models.current import CURRENT_SCORE_TYPES, current_scores
from ebbline.models.linear import LinearModel
from ebbline.operators.feature_table import build_current_features
from ebbline.operators.features import churn_labels
from ebbline.operators.feed import deduplicate_feed, split_late_lines
from ebbline.operators.windows import current_window, join_periods, window_calendar
from ebbline.plans.concurrency import run_concurrently
from ebbline.plans.materialize import materialize
from ebbline.schemas import FEATURE_KEYS, FEED_TYPES, LABEL_TYPES
from ebbline.sources.keyed_table import (
    ChangedKeys,
    KeyedTable,
    Partitioning,
    partition_by_month,
)
from ebbline.sources.storage import read_checkpoint, write_checkpoint
from ebbline.sources.tables import read_or_empty
from ebbline.streaming.job import MergeJob


class DailyRollup(MergeJob):
    """Maintains ``<folder>/daily`` and upserts lines that exceed the allowed lateness into ``<folder>/late_lines``."""

    input_types = FEED_TYPES

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        config: ChurnConfig = DEFAULT_CONFIG,
        allowed_days: int = 7,
    ) -> None:
        super().__init__(spark, folder, config)
        self.allowed_days = allowed_days
        self.store = DailyStore(spark, folder)
        self.late_lines = KeyedTable(
            spark,
            self._path("late_lines"),
            FEED_TYPES,
            ["line_id", "posted_at"],
            partition_by_month("posted_at"),
        )

    def result(self) -> DataFrame:
        return self.store.daily.read()

    def compact(self) -> list[str]:
        return self.store.compact() + self.late_lines.compact()

    def apply(self, updates: DataFrame) -> None:
        on_time, late = split_late_lines(updates, self.allowed_days)
        run_concurrently(
            self.spark,
            [
                lambda: self.store.merge(self._clean(on_time)),
                lambda: self.late_lines.upsert(deduplicate_feed(late)),
            ],
        )

    def _updates(self, stream: DataFrame) -> DataFrame:
        return stream


class HistoryJob(MergeJob):
    """Base class for jobs whose output is derived from daily rows that combine historical data and the live feed."""

    input_types = FEED_TYPES

    def __init__(
        self, spark: SparkSession, folder: str, config: ChurnConfig = DEFAULT_CONFIG
    ) -> None:
        super().__init__(spark, folder, config)
        self.store = DailyStore(spark, folder)

    def load_history(self, lines: DataFrame) -> None:
        """Backfill historical raw lines and publish the output table, before the stream first starts."""
        self.store.load_history(self._clean(lines))
        self._publish(None)

    def compact(self) -> list[str]:
        return self.store.compact()

    def apply(self, updates: DataFrame) -> None:
        changed_days = self.store.merge(updates)
        if changed_days.partitions:
            self._publish(changed_days)

    def _updates(self, stream: DataFrame) -> DataFrame:
        return self._clean(stream).select(*ARRIVAL_TYPES)

    @abstractmethod
    def _publish(self, changed_days: ChangedKeys | None) -> None:
        """Refresh the output table from the store for ``changed_days``, or in full if it is ``None``."""


class ChurnLabels(HistoryJob):
    """Publishes labels to ``<folder>/labels`` as their periods complete, and updates them for late-arriving lines."""

    def __init__(
        self, spark: SparkSession, folder: str, config: ChurnConfig = DEFAULT_CONFIG
    ) -> None:
        super().__init__(spark, folder, config)
        window_partitioning = Partitioning("window_id", "window_id")
        self.labels = KeyedTable(
            spark, self._path("labels"), LABEL_TYPES, FEATURE_KEYS, window_partitioning
        )

    def result(self) -> DataFrame:
        return self.labels.read()

    def compact(self) -> list[str]:
        return super().compact() + self.labels.compact()

    def _publish(self, changed_days: ChangedKeys | None) -> None:
        """Rebuild added, shifted or removed windows; in unchanged windows, recompute only the affected customers.

        A calendar is determined by its first day and window count, so the checkpoint stores only those.
        """
        calendar = materialize(window_calendar(self.store.dates(), self.config))
        first_day, window_count = calendar.agg(
            F.min("obs_ini").cast("string"), F.count("*")
        ).first()
        checkpoint_path = self._path("published_calendar.json")
        published_first_day, published_count = read_checkpoint(
            self.spark, checkpoint_path
        ) or (None, 0)
        is_incremental = changed_days is not None and first_day == published_first_day
        unchanged_count = min(window_count, published_count) if is_incremental else 0

        if not unchanged_count:
            self.labels.overwrite(
                churn_labels(self.store.daily.read(), calendar, self.config)
            )
        else:
            self._revise(
                changed_days, calendar.filter(F.col("window_id") <= unchanged_count)
            )
            if changed_window_ids := range(
                unchanged_count + 1, max(window_count, published_count) + 1
            ):
                new_windows = calendar.filter(F.col("window_id") > unchanged_count)
                labels = churn_labels(
                    self.store.rows_for(new_windows), new_windows, self.config
                )
                self.labels.upsert(labels, cleared=self.labels.read(changed_window_ids))
        write_checkpoint(self.spark, checkpoint_path, [first_day, window_count])

    def _revise(self, changed_days: ChangedKeys, calendar: DataFrame) -> None:
        stale = self.labels.changed_keys(
            join_periods(changed_days.keys, calendar, "obs_ini", "churn_end")
        )
        if not stale.partitions:
            return
        affected_windows = calendar.filter(F.col("window_id").isin(stale.partitions))
        daily = self.store.rows_for(affected_windows).join(
            stale.keys, "customer_id", "left_semi"
        )
        labels = churn_labels(daily, affected_windows, self.config).join(
            stale.keys, list(FEATURE_KEYS), "left_semi"
        )
        self.labels.upsert(labels, cleared=stale.keys)


class CurrentScores(HistoryJob):
    """Maintains churn scores for all current customers in ``<folder>/scores``.

    A single line can shift the current period and the outlier bounds, changing every score. The table is therefore
    rewritten after each batch, reading only the months in the current period. Writes alternate between two subfolders
    and ``live.json`` points to the complete one, so readers still see the previous scores if a batch fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        models: Sequence[LinearModel],
        config: ChurnConfig = DEFAULT_CONFIG,
    ) -> None:
        super().__init__(spark, folder, config)
        self.models = models

    def result(self) -> DataFrame:
        return read_or_empty(
            self.spark, self._path("scores", self._live_side()), CURRENT_SCORE_TYPES
        )

    def _publish(self, changed_days: ChangedKeys | None) -> None:
        current_daily = self.store.rows_for(
            current_window(self.store.dates(), self.config)
        )
        scores = current_scores(
            build_current_features(current_daily, self.config), self.models
        )
        inactive_dir = "b" if self._live_side() == "a" else "a"
        scores.write.mode("overwrite").parquet(self._path("scores", inactive_dir))
        write_checkpoint(self.spark, self._path("scores", "live.json"), inactive_dir)

    def _live_side(self) -> str:
        return read_checkpoint(self.spark, self._path("scores", "live.json")) or "a"
