"""The starting points that the queries share."""

import functools
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ebbline.config import DEFAULT_CONFIG, ChurnConfig
from ebbline.errors import NotEnoughDataError
from ebbline.evaluation.score_log import filter_valid_scores
from ebbline.models.linear import LinearModel, load_linear_models
from ebbline.models.training_set import TrainingSet
from ebbline.operators.cleaning import clean_lines
from ebbline.operators.feature_table import (
    clipped_features,
    build_current_features,
    build_raw_features,
    recent_rollup,
)
from ebbline.operators.rollup import daily_rollup, daily_totals
from ebbline.operators.windows import window_calendar
from ebbline.plans.materialize import materialize, new_scratch_path
from ebbline.sources.csv_files import write_export_files
from ebbline.sources.tables import empty_table, read_table

Query = Callable[[SparkSession, str], DataFrame]


def load_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main shop's invoice lines."""
    return read_table(spark, data_dir, "invoice_lines")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Those lines, cleaned."""
    return clean_lines(load_raw_lines(spark, data_dir))


def load_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines that arrived since, cleaned, redeliveries included."""
    return clean_lines(read_table(spark, data_dir, "invoice_feed"))


def totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily units and value, materialized."""
    return materialize(daily_totals(clean(spark, data_dir)))


def load_totals_and_calendar(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Those totals and their window calendar."""
    daily = totals(spark, data_dir)
    return daily, window_calendar(daily)


def load_daily_and_calendar(
    spark: SparkSession, data_dir: str, config: ChurnConfig = DEFAULT_CONFIG
) -> tuple[DataFrame, DataFrame]:
    """The full daily table, materialized, and its window calendar."""
    daily = materialize(daily_rollup(clean(spark, data_dir)))
    return daily, window_calendar(daily, config)


def load_unclipped_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table before clipping, materialized."""
    return build_raw_features(clean(spark, data_dir))


def load_clipped_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clipped feature table, materialized."""
    return materialize(load_clipped_features_lazy(spark, data_dir))


def load_clipped_features_lazy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clipped feature table, for a query that reads it a single time."""
    return clipped_features(clean(spark, data_dir))


def load_current_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clipped features of the latest observation period."""
    return build_current_features(recent_rollup(clean(spark, data_dir)))


def load_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    """The clipped features, split and prepared with the last window as the target."""
    return TrainingSet.build(load_clipped_features(spark, data_dir))


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usable rows of the score log."""
    return filter_valid_scores(read_table(spark, data_dir, "score_log"))


def load_saved_models(spark: SparkSession, data_dir: str) -> list[LinearModel]:
    """The logistic models in the table of terms."""
    return load_linear_models(read_table(spark, data_dir, "model_terms"))


def load_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive of a second shop's CSV exports, line by line."""
    return read_table(spark, data_dir, "invoice_exports")


def restore_export_folder(spark: SparkSession, data_dir: str) -> str:
    """A new folder that holds the archived exports as CSV files."""
    folder = new_scratch_path(spark, "exports")
    write_export_files(load_exports(spark, data_dir), folder)
    return folder


def empty_on_insufficient_data(schema: str) -> Callable[[Query], Query]:
    """Make a query log a ``NotEnoughDataError`` and return no rows, with its usual columns."""

    def decorate(query: Query) -> Query:
        @functools.wraps(query)
        def guarded(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir)
            except NotEnoughDataError as error:
                logging.getLogger(query.__module__).warning(
                    "%s has no rows: %s", query.__name__, error
                )
                return empty_table(spark, schema)

        return guarded

    return decorate
