"""Pipelines from clean lines to features. Reused intermediate tables are materialized to avoid recomputation."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.config import DEFAULT_CONFIG, ChurnConfig
from ebbline.operators.cleaning import period_name
from ebbline.operators.features import aggregate_buyer_windows, churn_features
from ebbline.operators.outliers import winsorize
from ebbline.operators.rollup import (
    HAS_DAILY_KEY,
    daily_rollup,
    date_summary,
    drop_zero_net_days,
    aggregate_daily_with_null_keys,
    filter_keyed_lines,
)
from ebbline.operators.windows import (
    current_window,
    join_observation_periods,
    window_calendar,
)
from ebbline.plans.concurrency import run_concurrently
from ebbline.plans.materialize import materialize
from ebbline.schemas import FEATURE_KEYS, FEATURES

_MAX_MONTH_LENGTH = datetime.timedelta(days=31)


def build_raw_features(
    lines: DataFrame, config: ChurnConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build and materialize the unclipped feature table from clean lines."""
    return _build_features_from_daily(materialize(daily_rollup(lines)), config)


def clip_features(
    features: DataFrame, config: ChurnConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Clip the configured features of a stored or materialized table to per-window Tukey fences."""
    return winsorize(
        features, config.clipped_features, "window_id", config.fence_multiplier
    )


def clipped_features(
    lines: DataFrame, config: ChurnConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the model-ready feature table from clean lines: labelled, and clipped per window."""
    return clip_features(build_raw_features(lines, config), config)


def period_and_features(
    lines: DataFrame, config: ChurnConfig = DEFAULT_CONFIG
) -> tuple[str, DataFrame]:
    """Compute both ``period_name`` and ``clipped_features`` from a single rollup of the clean lines."""
    unfiltered_daily = materialize(aggregate_daily_with_null_keys(lines))
    daily = drop_zero_net_days(unfiltered_daily.filter(HAS_DAILY_KEY))
    period, features = run_concurrently(
        lines.sparkSession,
        [
            lambda: period_name(unfiltered_daily),
            lambda: _build_features_from_daily(daily, config),
        ],
    )
    return period, clip_features(features, config)


def last_window_features(
    lines: DataFrame, config: ChurnConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build ``clipped_features`` for the highest ``window_id``, rolling up only that window's lines."""
    dates = materialize(date_summary(lines))
    calendar = window_calendar(dates, config)
    windows_with_buyers = join_observation_periods(
        dates.filter("items_buy > 0"), calendar
    ).select(*calendar.columns)
    last_window = materialize(windows_with_buyers.orderBy(F.desc("window_id")).limit(1))
    return clip_features(
        materialize(
            churn_features(rollup_for_calendar(lines, last_window), last_window, config)
        ),
        config,
    )


def rollup_for_calendar(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build the daily table for a calendar's date range. The bounds are literals to allow predicate pushdown."""
    start_date, end_date = calendar.agg(F.min("obs_ini"), F.max("churn_end")).first()
    return daily_rollup(
        lines.filter(F.col("invoice_date").between(F.lit(start_date), F.lit(end_date)))
    )


def build_current_features(
    daily: DataFrame, config: ChurnConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build clipped features for customers in the observation period that ends on the latest daily date.

    Their outcome is not known yet, so there is no label and ``customer_longevity`` is null. ``as_of`` is
    that latest date and ``observed_value`` is the customer's exact, unclipped value in the period.
    """
    customers = aggregate_buyer_windows(daily, current_window(daily, config), config)
    extra_columns = ("obs_end AS as_of", "total_value_obs AS observed_value")
    features = materialize(
        customers.selectExpr(*FEATURE_KEYS, *extra_columns, *FEATURES)
    )
    return clip_features(features, config).drop("window_id")


def recent_rollup(lines: DataFrame, config: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Build only the recent part of the daily table that ``build_current_features`` needs.

    The latest lines may all net to zero, which moves the latest daily date back. The lookback includes a
    one-month buffer for this, with a fallback to the full history if that is not enough.
    """
    latest_line_date = latest_date(filter_keyed_lines(lines))
    if latest_line_date is not None:
        min_as_of = latest_line_date - _MAX_MONTH_LENGTH
        daily = materialize(
            daily_rollup(
                lines.filter(F.col("invoice_date") >= lookback_start(min_as_of, config))
            )
        )
        as_of = latest_date(daily)
        if as_of is not None and as_of >= min_as_of:
            return daily
    return materialize(daily_rollup(lines))


def lookback_start(
    as_of: datetime.date, config: ChurnConfig = DEFAULT_CONFIG
) -> datetime.date:
    """Return a date on or before the start of the observation period that ends on ``as_of``."""
    return as_of - config.obs_months * _MAX_MONTH_LENGTH


def latest_date(rows: DataFrame) -> datetime.date | None:
    """Return the maximum ``invoice_date``, or None if there is none."""
    return rows.agg(F.max("invoice_date")).first()[0]


def _build_features_from_daily(daily: DataFrame, config: ChurnConfig) -> DataFrame:
    return materialize(churn_features(daily, window_calendar(daily, config), config))
