"""A table of point-in-time scores from each saved model at every month end, with the actual outcomes."""

import datetime
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.config import DEFAULT_CONFIG, ChurnConfig
from ebbline.functions.sql import with_sql_columns
from ebbline.models.linear import LinearModel, score_with_models
from ebbline.operators.feature_table import clip_features, rollup_for_calendar
from ebbline.operators.features import aggregate_buyer_windows
from ebbline.operators.rollup import daily_rollup, date_summary
from ebbline.operators.windows import month_end_calendar
from ebbline.plans.materialize import materialize
from ebbline.schemas import FEATURE_KEYS, FEATURES, LABEL
from ebbline.sources.storage import exists, join_path
from ebbline.sources.tables import overwrite_partitions, read_or_empty, write_table

HISTORY_TYPES = {
    "as_of": "date",
    "model_name": "string",
    "customer_id": "string",
    "total_value_obs": "decimal(38,4)",
    "score": "double",
    "prediction": "int",
    LABEL: "int",
}


def backfill_scores(
    lines: DataFrame,
    models: Sequence[LinearModel],
    path: str,
    month_ends: Collection[datetime.date] | None = None,
    config: ChurnConfig = DEFAULT_CONFIG,
) -> list[datetime.date]:
    """Score customers at ``month_ends`` (default: all) in one pass over clean lines and return the dates processed.

    Each month end has its own anchor and clipping bounds. Only the label depends on later lines, and it is null
    until the label period ends. The partitions for these dates are overwritten; others are left unchanged.
    """
    if month_ends is None:
        daily = materialize(daily_rollup(lines))
        calendar = materialize(month_end_calendar(daily, config))
    else:
        is_requested = F.col("obs_end").isin(*month_ends)
        calendar = materialize(
            month_end_calendar(date_summary(lines), config).filter(is_requested)
        )
        daily = rollup_for_calendar(lines, calendar)
    labelled_by_date = dict(calendar.select("obs_end", "is_labelled").collect())

    label = F.when(
        F.col("obs_end").isin(*filter(labelled_by_date.get, labelled_by_date)),
        F.col(LABEL),
    ).alias(LABEL)
    extra_columns = [
        F.col("obs_end").alias("as_of"),
        F.col("total_value_obs").alias("observed_value"),
        label,
    ]
    features = materialize(
        aggregate_buyer_windows(daily, calendar, config).select(
            *FEATURE_KEYS, *FEATURES, *extra_columns
        )
    )
    scored = score_with_models(clip_features(features, config), models)
    history = with_sql_columns(scored, {"total_value_obs": "observed_value"}).select(
        *HISTORY_TYPES
    )
    overwrite_partitions(history, path, "as_of")

    scored_dates = features.agg(F.collect_set("as_of")).first()[0] if models else []
    for empty_date in labelled_by_date.keys() - scored_dates:
        if exists(
            lines.sparkSession, partition_path := join_path(path, f"as_of={empty_date}")
        ):
            write_table(history.drop("as_of").limit(0), partition_path)
    return sorted(labelled_by_date)


def read_score_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the score history, with one row per month end, model and customer."""
    return read_or_empty(spark, path, HISTORY_TYPES)
