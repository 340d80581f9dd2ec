"""Per-model summary metrics and model rankings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbline.evaluation.ranking import AUC, AUC_POINTS, cumulative_counts_by_score
from ebbline.evaluation.score_log import BY_MODEL, last_window
from ebbline.functions.classification import (
    BINARY_METRICS,
    TOTAL_COUNT,
    CONFUSION_COUNTS,
    IS_PREDICTED_POSITIVE,
)
from ebbline.functions.numeric import fraction_sort_key
from ebbline.functions.sql import with_sql_columns, aliased_columns

# Keeps the log loss finite when the true class has a predicted probability of 0.
_MIN_PROBABILITY = "1e-15D"

_TOTALS = {
    "true_negatives": f"sum(if({IS_PREDICTED_POSITIVE}, 0, negatives))",
    "false_positives": f"sum(if({IS_PREDICTED_POSITIVE}, negatives, 0))",
    "false_negatives": f"sum(if({IS_PREDICTED_POSITIVE}, 0, positives))",
    "true_positives": f"sum(if({IS_PREDICTED_POSITIVE}, positives, 0))",
    "total_loss": (
        f"-sum(positives * ln(greatest(score, {_MIN_PROBABILITY}))"
        f" + negatives * ln(greatest(1 - score, {_MIN_PROBABILITY})))"
    ),
    **AUC_POINTS,
}
_METRICS = {
    "cases": TOTAL_COUNT,
    "churners": "true_positives + false_negatives",
    **BINARY_METRICS,
    "roc_auc": AUC,
    "log_loss": f"total_loss / {TOTAL_COUNT}",
}


def summarize(scores_df: DataFrame, group_cols: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute ``cases``, ``churners``, confusion counts, binary metrics, ``roc_auc`` and ``log_loss`` per group.

    All metrics are derived from the counts per distinct score, so the input is scanned once.
    """
    return with_sql_columns(
        cumulative_counts_by_score(scores_df, group_cols)
        .groupBy(*group_cols)
        .agg(*aliased_columns(_TOTALS)),
        _METRICS,
    )


def rank_by_auc(summary_df: DataFrame) -> DataFrame:
    """Add ``rank_no`` to a summary with one row per candidate model.

    Models are ranked by descending AUC, nulls last. Exact ties are broken by ``list_position``.
    """
    auc_sort_key = F.expr(fraction_sort_key(*AUC_POINTS))
    rank_window = Window.orderBy(
        auc_sort_key.desc_nulls_last(), "list_position", "model_name"
    )
    return summary_df.withColumn("rank_no", F.row_number().over(rank_window))


def best_logged_model(scores_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Return the candidate model with the highest AUC in the validation (second-to-last) window."""
    validation_df = scores_df.filter(F.col("window_id") == last_window(scores_df) - 1)
    summary_df = summarize(validation_df, [*BY_MODEL, "window_id"]).filter(
        "roc_auc IS NOT NULL"
    )
    ranked_df = rank_by_auc(summary_df.join(candidates_df, "model_name"))
    return (
        with_sql_columns(ranked_df, {"competitors": "int(count(*) OVER ())"})
        .filter("rank_no = 1")
        .selectExpr(
            "model_name",
            "list_position",
            "window_id",
            "cases AS validation_rows",
            "roc_auc AS validation_auc",
            "competitors",
        )
    )


def logged_leaderboard(scores_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Return the candidate models ranked by AUC in the last window, with their classification metrics."""
    test_df = scores_df.filter(F.col("window_id") == last_window(scores_df))
    ranked_df = rank_by_auc(summarize(test_df).join(candidates_df, "model_name"))
    return ranked_df.select(
        "model_name", "rank_no", "roc_auc", *BINARY_METRICS, *CONFUSION_COUNTS
    )
