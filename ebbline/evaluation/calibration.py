"""Isotonic calibration: fit the non-decreasing mapping from score to probability that minimizes squared error.

The pool adjacent violators algorithm (PAVA) gives the same result regardless of merge order. Each score
range bucket is therefore pooled independently, and the resulting blocks are merged in a tree reduction,
a fixed number of buckets at a time. All models are fitted in the same pass.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbline.evaluation.score_log import BY_MODEL, last_window
from ebbline.functions.sql import with_sql_columns, aliased_columns
from ebbline.plans.materialize import materialize
from ebbline.plans.ordered import (
    BUCKET_COLUMN,
    running_totals,
    estimate_bucket_bounds,
    with_range_bucket,
)
from ebbline.plans.sizing import broadcast_if_small

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLICES_PER_MERGE = 32

_BLOCK_SCHEMA = (
    "model_name string, low double, high double, churners bigint, cases bigint"
)
_COUNTS = {"churners": "count_if(outcome = 1)", "cases": "count(*)"}


def fit_isotonic(scores_df: DataFrame) -> DataFrame:
    """Fit an isotonic regression per model and return its blocks.

    Each block maps scores from ``low`` to ``high`` to the probability ``churners / cases``.
    """
    counts_df = materialize(
        scores_df.groupBy(*BY_MODEL, "score").agg(*aliased_columns(_COUNTS))
    )
    bounds = estimate_bucket_bounds(counts_df, "score")
    blocks = counts_df.selectExpr(*BY_MODEL, "score AS low", "score AS high", *_COUNTS)
    while bounds:
        blocks = (
            with_range_bucket(blocks, "low", bounds)
            .groupBy(*BY_MODEL, BUCKET_COLUMN)
            .applyInPandas(_pool_adjacent_violators, _BLOCK_SCHEMA)
        )
        bounds = bounds[SLICES_PER_MERGE - 1 :: SLICES_PER_MERGE]
    return materialize(
        blocks.groupBy(*BY_MODEL).applyInPandas(_pool_adjacent_violators, _BLOCK_SCHEMA)
    )


def calibrate(scores_df: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return ``churners``, ``cases`` and the ``calibrated`` probability per fitted model and distinct score.

    Scores between two blocks are linearly interpolated. Scores outside the fitted range take the boundary values.
    """
    knots_df = blocks.selectExpr(
        *BY_MODEL,
        "explode(array_distinct(array(low, high))) AS knot",
        "churners / cases AS level",
    )
    knot_window = Window.partitionBy(*BY_MODEL).orderBy("knot")
    segments_df = knots_df.withColumns(
        {
            "segment_no": F.row_number().over(knot_window),
            "next_knot": F.lead("knot").over(knot_window),
            "next_level": F.lead("level").over(knot_window),
        }
    )
    # Union the knots with the scores so that the running knot count gives each score's segment number.
    combined_df = scores_df.select(*BY_MODEL, "score", "outcome").unionByName(
        knots_df.selectExpr(*BY_MODEL, "knot AS score"), allowMissingColumns=True
    )
    count_exprs = {
        "churners": _COUNTS["churners"],
        "cases": "count(outcome)",
        "knots": "count_if(outcome IS NULL)",
    }
    cumulative_df = running_totals(combined_df, BY_MODEL, "score", count_exprs).where(
        "cases > 0"
    )
    calibrated_sql = """CASE
        WHEN score <= knot OR next_knot IS NULL THEN level
        ELSE level + (next_level - level) * ((score - knot) / (next_knot - knot))
    END"""
    return (
        with_sql_columns(cumulative_df, {"segment_no": "greatest(knots_so_far, 1)"})
        .join(broadcast_if_small(segments_df), [*BY_MODEL, "segment_no"])
        .selectExpr(*BY_MODEL, "score", *_COUNTS, f"{calibrated_sql} AS calibrated")
    )


def recalibration_report(scores_df: DataFrame) -> DataFrame:
    """Fit on all windows but the last, and compare the last window's Brier score before and after calibration."""
    test_window = last_window(scores_df)
    blocks = fit_isotonic(scores_df.where(F.col("window_id") < test_window))
    calibrated_df = calibrate(
        scores_df.where(F.col("window_id") == test_window), blocks
    )
    metric_exprs = {
        "test_rows": "sum(cases)",
        "brier_before": _brier_score_sql("score"),
        "brier_after": _brier_score_sql("calibrated"),
        "mean_calibrated": "sum(cases * calibrated) / sum(cases)",
    }
    train_counts_df = blocks.groupBy(*BY_MODEL).agg(F.sum("cases").alias("train_rows"))
    return train_counts_df.join(
        calibrated_df.groupBy(*BY_MODEL).agg(*aliased_columns(metric_exprs)),
        list(BY_MODEL),
    )


def _brier_score_sql(probability: str) -> str:
    return f"sum(churners * pow(1 - {probability}, 2) + (cases - churners) * pow({probability}, 2)) / sum(cases)"


def _pool_adjacent_violators(blocks: pd.DataFrame) -> pd.DataFrame:
    """Merge one model's adjacent blocks until their churn rates are strictly increasing.

    Each iteration merges all non-increasing runs at once.
    """
    blocks = blocks.sort_values("low")
    low, high, churners, cases = (
        blocks[name].to_numpy() for name in ("low", "high", "churners", "cases")
    )
    while len(
        run_starts := np.flatnonzero(np.diff(churners / cases, prepend=-1) > 0)
    ) < len(low):
        low = low[run_starts]
        high = np.maximum.reduceat(high, run_starts)
        churners = np.add.reduceat(churners, run_starts)
        cases = np.add.reduceat(cases, run_starts)
    pooled_columns = {"low": low, "high": high, "churners": churners, "cases": cases}
    return pd.DataFrame({"model_name": blocks["model_name"].iloc[0], **pooled_columns})
