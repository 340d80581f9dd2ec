"""Helpers for the log of scores produced by external models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.classification import HAS_KNOWN_OUTCOME, IS_VALID_SCORE
from ebbline.schemas import require_columns

BY_MODEL = ("model_name",)


def filter_valid_scores(log_df: DataFrame) -> DataFrame:
    """Keep rows with a non-null model name, a score in [0, 1] and a known outcome."""
    require_columns(log_df, [*BY_MODEL, "score", "outcome"], "the score log")
    return log_df.filter(
        f"model_name IS NOT NULL AND {IS_VALID_SCORE} AND {HAS_KNOWN_OUTCOME}"
    )


def with_run_date(log_df: DataFrame) -> DataFrame:
    """Derive ``run_date`` from ``scored_at``, dropping rows where the timestamp is null."""
    return log_df.filter("scored_at IS NOT NULL").withColumn(
        "run_date", F.col("scored_at").cast("date")
    )


def last_window(scores_df: DataFrame) -> Column:
    """Return the maximum ``window_id`` as a literal, so that filters on it are pushed down to the scan."""
    return F.lit(scores_df.agg(F.max("window_id")).first()[0]).cast("int")
