"""Queries for each stage of the feature pipeline, from raw invoice lines to clipped features."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.config import ChurnConfig
from ebbline.operators import features, leak_free, outliers, rollup, sampling, windows
from ebbline.operators.feature_table import clipped_features
from ebbline.queries import inputs
from ebbline.schemas import FEATURES


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop anonymous and non-product invoice lines, normalize dates and cast customer IDs to strings."""
    return inputs.clean(spark, data_dir)


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases and returns by customer, day and country."""
    return rollup.daily_rollup(inputs.clean(spark, data_dir))


def window_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterly observation periods covered by the data, each with its label period."""
    totals_df = rollup.daily_totals(inputs.clean(spark, data_dir))
    return windows.window_calendar(totals_df).select(*windows.CALENDAR_COLUMNS)


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each observed customer a churn label based on their spend in the label period."""
    return features.churn_labels(*inputs.load_totals_and_calendar(spark, data_dir))


def purchase_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, longevity and purchase cadence per customer and window."""
    return features.purchase_timing(*inputs.load_totals_and_calendar(spark, data_dir))


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 19 behavioural features per customer and quarter, with a churn label for the next quarter."""
    return features.churn_features(*inputs.load_daily_and_calendar(spark, data_dir))


def churn_features_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table with one-month observation periods and overlapping three-month label periods."""
    monthly_config = ChurnConfig(obs_months=1, label_months=3)
    return features.churn_features(
        *inputs.load_daily_and_calendar(spark, data_dir, monthly_config), monthly_config
    )


def leak_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute corrected versions of the features that leak future data or do not measure what their names imply."""
    return leak_free.leak_free_features(inputs.clean(spark, data_dir))


def tukey_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and Tukey outlier fences per feature and window."""
    return outliers.tukey_fences(
        inputs.load_unclipped_features(spark, data_dir), FEATURES
    )


def approx_tukey_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and Tukey fences in a single pass, with a rank error of at most 0.1%."""
    return outliers.approx_tukey_fences(churn_features(spark, data_dir), FEATURES)


def winsorize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table with each feature clipped to its window's Tukey fences."""
    return clipped_features(inputs.clean(spark, data_dir))


def winsorize_lines_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw lines with extra quantity and total price columns clipped to per-country Tukey fences."""
    amount_cols = ["quantity", "total_price"]
    lines_df = inputs.load_raw_lines(spark, data_dir).select(
        "invoice_no", "stock_code", "country", *amount_cols
    )
    return outliers.winsorize(lines_df, amount_cols, group="country", suffix="_clipped")


def monthly_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 100 cleaned lines per calendar month."""
    return sampling.monthly_sample(inputs.clean(spark, data_dir))
