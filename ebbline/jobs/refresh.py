"""Incrementally refresh a published feature dataset with new and late-arriving lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.config import DEFAULT_CONFIG, ChurnConfig
from ebbline.functions.lines import month_number
from ebbline.jobs.daily_store import DailyStore
from ebbline.jobs.etl import FeatureDataset
from ebbline.operators.cleaning import get_boundary_months
from ebbline.operators.feature_table import clip_features
from ebbline.operators.features import churn_features
from ebbline.operators.windows import window_calendar
from ebbline.plans.materialize import materialize
from ebbline.sources.storage import is_complete
from ebbline.sources.tables import write_table


def publish_history(
    store: DailyStore,
    lines: DataFrame,
    output_folder: str,
    config: ChurnConfig = DEFAULT_CONFIG,
) -> FeatureDataset:
    """Load clean lines into a new store and write the same dataset that the main ETL job would produce."""
    store.load_history(lines)
    return _publish(store, output_folder, config)


def refresh_features(
    store: DailyStore,
    published: FeatureDataset,
    feed: DataFrame,
    config: ChurnConfig = DEFAULT_CONFIG,
) -> FeatureDataset:
    """Merge clean feed lines into the store and write the features next to ``published``, named for the new period.

    The result always matches a full rebuild, even if earlier merges were never published or ``published`` is
    stale, because the store tracks its own latest dataset and the changes since then.
    """
    store.merge(feed)
    return _publish(store, published.folder, config)


def _publish(store: DailyStore, folder: str, config: ChurnConfig) -> FeatureDataset:
    """Copy unaffected windows and fully rebuild the rest, as one line can shift a window's anchors and clipping bounds."""
    dataset = FeatureDataset(folder, store.state().period)
    calendar = materialize(window_calendar(store.dates(), config))
    unaffected, last_unaffected_id = _read_unaffected_windows(store, calendar, config)
    stale_windows = calendar.filter(F.col("window_id") > last_unaffected_id)
    rebuilt = clip_features(
        materialize(
            churn_features(store.rows_for(stale_windows), stale_windows, config)
        ),
        config,
    )
    write_table(
        rebuilt if unaffected is None else unaffected.unionByName(rebuilt), dataset.path
    )
    store.mark_published({"path": dataset.path, "config": repr(config)})
    return dataset


def _read_unaffected_windows(
    store: DailyStore, calendar: DataFrame, config: ChurnConfig
) -> tuple[DataFrame | None, int]:
    """Return the rows and count of the published windows that end before the earliest month with unpublished lines.

    A line that shifts the start of the calendar precedes the end of every window, so it invalidates all of them.
    """
    state = store.state()
    latest = state.published
    if (
        latest is None
        or latest["config"] != repr(config)
        or not is_complete(store.spark, latest["path"])
    ):
        return None, 0
    if months := get_boundary_months(state.unpublished_period):
        calendar = calendar.filter(f"{month_number('churn_end')} < {min(months)}")
    published_df = store.spark.read.parquet(latest["path"])
    last_unaffected_id = min(
        calendar.count(), published_df.agg(F.max("window_id")).first()[0] or 0
    )
    return (
        published_df.filter(F.col("window_id") <= last_unaffected_id),
        last_unaffected_id,
    )
