"""A persisted daily rollup table, updated incrementally with new and late-arriving invoice lines."""

from collections import Counter
from dataclasses import asdict, dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.functions.lines import month_number
from ebbline.operators.cleaning import UNKNOWN_PERIOD, merge_periods, period_name
from ebbline.operators.rollup import ROLLUP_INPUTS, daily_rollup, filter_keyed_lines
from ebbline.operators.windows import IS_PURCHASE
from ebbline.plans.concurrency import run_concurrently
from ebbline.plans.materialize import materialize
from ebbline.schemas import CLEAN_TYPES, DAILY_KEYS, DAILY_TYPES, FEED_TYPES
from ebbline.sources.keyed_table import ChangedKeys, KeyedTable, partition_by_month
from ebbline.sources.storage import join_path, read_checkpoint, write_checkpoint

_LINE_TYPES = {name: (FEED_TYPES | CLEAN_TYPES)[name] for name in ROLLUP_INPUTS}
ARRIVAL_TYPES = {"line_id": FEED_TYPES["line_id"], **_LINE_TYPES}

# Counts keyed by ISO date.
CountsByDate = dict[str, int]


@dataclass(frozen=True)
class StoreState:
    """The periods a store has ingested and their publication status.

    Attributes:
        history_period: The month range of the historical load, as ``START_END``.
        merged_period: The month range of all merged lines.
        published: Caller-supplied metadata for the last dataset published from the store.
        unpublished_period: The month range of the lines merged since the last publication.
    """

    history_period: str = UNKNOWN_PERIOD
    merged_period: str = UNKNOWN_PERIOD
    published: dict | None = None
    unpublished_period: str = UNKNOWN_PERIOD

    @property
    def period(self) -> str:
        """The month range covering both historical and merged lines."""
        return merge_periods(self.history_period, self.merged_period)


class DailyStore:
    """The daily rollup table in ``<folder>/daily`` and its source lines.

    Distinct counts are not additive, and a day that netted to zero may reappear, so each affected day is
    re-aggregated from all its lines. The lines are stored next to the table and are also partitioned by month.
    A batch reads only the affected partitions and writes only its own lines and customer-days.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        def make_table(name: str, types: dict[str, str], *keys: str) -> KeyedTable:
            return KeyedTable(
                spark,
                join_path(folder, name),
                types,
                (*DAILY_KEYS, *keys),
                partition_by_month("invoice_date"),
            )

        self.spark = spark
        self.daily = make_table("daily", DAILY_TYPES)
        self.arrivals = make_table("arrived_lines", ARRIVAL_TYPES, "line_id")
        self._history = make_table("history_lines", _LINE_TYPES)
        self._state_marker = join_path(folder, "state.json")
        self._dates_marker = join_path(folder, "dates.json")

    def load_history(self, lines: DataFrame) -> None:
        """Run the initial load from clean lines. Reloading overwrites the history but preserves merged lines."""
        self._save_state(published=None)
        history = filter_keyed_lines(lines).select(*_LINE_TYPES)
        daily = daily_rollup(history.unionByName(self.arrivals.read().drop("line_id")))
        period, *_ = run_concurrently(
            self.spark,
            [
                lambda: period_name(lines),
                lambda: self._history.overwrite(history),
                lambda: self.daily.overwrite(daily),
            ],
        )
        self._save_state(history_period=period)

    def merge(self, batch: DataFrame) -> ChangedKeys:
        """Insert, update and delete the daily rows affected by a batch of clean feed lines.

        Lines are recorded only after their daily rows are written, and a fully recorded batch writes no rows.
        Replaying all or part of a batch is therefore idempotent, and an interrupted merge can simply be retried.
        """
        incoming = filter_keyed_lines(batch).select(*ARRIVAL_TYPES)
        changed, period = run_concurrently(
            self.spark,
            [lambda: self.daily.changed_keys(incoming), lambda: period_name(batch)],
        )
        state = self.state()
        self._save_state(
            merged_period=merge_periods(state.merged_period, period),
            unpublished_period=merge_periods(state.unpublished_period, period),
        )
        existing = self.arrivals.lookup(changed)
        combined = incoming.selectExpr("*", "true AS is_new").union(
            existing.selectExpr("*", "false")
        )
        deduplicated = combined.groupBy(*ARRIVAL_TYPES).agg(
            F.min("is_new").alias("is_new")
        )
        lines = materialize(
            deduplicated.unionByName(
                self._history.lookup(changed), allowMissingColumns=True
            )
        )
        if not lines.filter("is_new").isEmpty():
            self._replace_days(daily_rollup(lines), changed)
            self.arrivals.upsert(lines.filter("is_new"))
        return changed

    def merge_backlog(self, feed: DataFrame) -> None:
        """Merge stored clean feed lines in batches, one per calendar month of ``posted_at``, oldest first."""
        posting_month = month_number("posted_at")
        for month in sorted(
            feed.selectExpr(f"collect_set({posting_month})").first()[0]
        ):
            self.merge(feed.filter(f"{posting_month} = {month}"))

    def rows_for(self, calendar: DataFrame) -> DataFrame:
        """Read the daily rows from the month partitions that overlap any calendar window."""
        month_starts = "explode(sequence(trunc(obs_ini, 'month'), churn_end, INTERVAL 1 MONTH)) AS first_day"
        months = (
            calendar.selectExpr(month_starts)
            .selectExpr(f"collect_set({month_number('first_day')})")
            .first()[0]
        )
        return self.daily.read(months)

    def dates(self) -> DataFrame:
        """Return one row per date for building a calendar, with a positive ``items_net`` if it had any purchase.

        The table is scanned only on first use or after an interrupted run; merges update the counts incrementally.
        """
        counts = self._current_date_counts()
        if counts is None:
            counts = self._save_date_counts(
                self.daily.read().withColumn("sign", F.lit(1)), {}, {}
            )
        row_counts, purchase_counts = counts
        table = pa.table(
            {
                "invoice_date": list(row_counts),
                "items_net": [purchase_counts.get(date, 0) for date in row_counts],
            }
        )
        dates = self.spark.createDataFrame(
            table, "invoice_date string, items_net bigint"
        )
        return dates.withColumn("invoice_date", F.col("invoice_date").cast("date"))

    def compact(self) -> list[str]:
        """Compact the merged changes into their tables and return the folders that are now safe to delete."""
        return self.daily.compact() + self.arrivals.compact() + self._history.compact()

    def state(self) -> StoreState:
        """Read the ingested periods and latest publication. A merge updates this state before changing any row."""
        return StoreState(**read_checkpoint(self.spark, self._state_marker) or {})

    def mark_published(self, metadata: dict) -> None:
        """Record that a dataset was published from the store's current contents."""
        self._save_state(published=metadata, unpublished_period=UNKNOWN_PERIOD)

    def _save_state(self, **changes: object) -> None:
        write_checkpoint(
            self.spark, self._state_marker, asdict(replace(self.state(), **changes))
        )

    def _replace_days(self, new_rows: DataFrame, changed: ChangedKeys) -> None:
        counts = self._current_date_counts()
        if counts is None:
            self.daily.upsert(new_rows, changed.keys)
            return
        new_rows = materialize(new_rows)
        old_rows = self.daily.lookup(changed)
        self.daily.upsert(new_rows, changed.keys)
        self._save_date_counts(
            new_rows.selectExpr("*", "1 AS sign").union(old_rows.selectExpr("*", "-1")),
            *counts,
        )

    def _current_date_counts(self) -> list[CountsByDate] | None:
        version, *counts = read_checkpoint(self.spark, self._dates_marker) or [None]
        return counts if version == self.daily.version() else None

    def _save_date_counts(
        self, deltas: DataFrame, row_counts: CountsByDate, purchase_counts: CountsByDate
    ) -> list[CountsByDate]:
        """Apply signed daily rows to the per-date row and purchase counts, and checkpoint the result."""
        row_counts = Counter(row_counts)
        purchase_counts = Counter(purchase_counts)
        by_date = deltas.groupBy(F.col("invoice_date").cast("string"))
        for date, rows, purchases in by_date.agg(
            F.sum("sign"), F.expr(f"sum(if({IS_PURCHASE}, sign, 0))")
        ).collect():
            row_counts[date] += rows
            purchase_counts[date] += purchases
        counts = [+row_counts, +purchase_counts]
        write_checkpoint(
            self.spark, self._dates_marker, [self.daily.version(), *counts]
        )
        return counts
