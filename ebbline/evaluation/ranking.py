"""Ranking metrics: ROC, precision-recall and lift.

Rows are first counted per distinct score, and running totals are computed in range buckets. This keeps the
work distributed under skew, such as a model with a third of all rows or with all its scores in a narrow range.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.numeric import ratio
from ebbline.functions.sql import double_array, aliased_columns
from ebbline.plans.materialize import materialize
from ebbline.plans.ordered import running_totals
from ebbline.plans.sizing import broadcast_if_small

_CLASS_COUNTS = {
    "positives": "count_if(outcome = 1)",
    "negatives": "count_if(outcome = 0)",
}

# AUC numerator and denominator (Mann-Whitney U, doubled). Each positive-negative pair counts 2 if the positive
# scores higher and 1 on a tie. Exact decimals are used because the number of pairs can overflow 64 bits.
AUC_POINTS = {
    "points_won": "sum(CAST(negatives AS DECIMAL(18,0)) * (2 * positives_so_far - positives))",
    "points_possible": "CAST(2 * sum(negatives) AS DECIMAL(18,0)) * sum(positives)",
}
AUC = ratio("points_won", "points_possible")


def cumulative_counts_by_score(
    scores_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct score, with running totals in descending score order."""
    return running_totals(
        scores_df, group_cols, "score", _CLASS_COUNTS, descending=True
    )


def roc_auc(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC per group, or null if a class is missing."""
    total_exprs = {name: f"sum({name})" for name in _CLASS_COUNTS}
    totals_df = (
        cumulative_counts_by_score(scores_df, group_cols)
        .groupBy(*group_cols)
        .agg(*aliased_columns(total_exprs | AUC_POINTS))
    )
    return totals_df.selectExpr(*group_cols, *total_exprs, f"{AUC} AS roc_auc")


def approx_roc_auc(
    scores_df: DataFrame, group_cols: Sequence[str], max_error: float = 0.005
) -> DataFrame:
    """Estimate the ROC AUC within ``max_error``, in a single pass that shuffles only quantile sketches.

    Each class is approximated by evenly spaced quantiles of its scores. The error in its CDF is at most half
    a quantile step plus the sketch's rank error, and the AUC error is at most the sum over both classes. The
    bound is rank-based, so it also holds for tied or tightly clustered scores.
    """
    num_quantiles = math.ceil(4 / max_error)
    sketch_sql = f"percentile_approx(score, {double_array((i + 0.5) / num_quantiles for i in range(num_quantiles))}, {num_quantiles})"
    sketch_exprs = {
        "positive_scores": f"{sketch_sql} FILTER (WHERE outcome = 1)",
        "negative_scores": f"{sketch_sql} FILTER (WHERE outcome = 0)",
    }
    sketches_df = scores_df.groupBy(*group_cols).agg(
        *aliased_columns(_CLASS_COUNTS | sketch_exprs)
    )
    explode_sql = """inline(concat(
        transform(coalesce(positive_scores, array()), s -> struct(s AS score, 1 AS outcome)),
        transform(coalesce(negative_scores, array()), s -> struct(s AS score, 0 AS outcome))
    ))"""
    quantiles_df = sketches_df.selectExpr(
        *group_cols, "positives AS churners", "negatives AS others", explode_sql
    )
    auc_df = roc_auc(quantiles_df, [*group_cols, "churners", "others"])
    return auc_df.selectExpr(
        *group_cols,
        "churners AS positives",
        "others AS negatives",
        "roc_auc AS auc_estimate",
    )


def roc_curve(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the points of each group's ROC curve, including the origin.

    An intermediate point between two equal steps is collinear with its neighbours and is dropped.
    """
    is_top_score = "positives_so_far + negatives_so_far = positives + negatives"
    is_step_change = "following IS NULL OR following.positives != positives OR following.negatives != negatives"
    point_sql = "struct(negatives_so_far AS false_positives, positives_so_far AS true_positives, score AS threshold)"
    origin_sql = (
        "struct(0L AS false_positives, 0L AS true_positives, double(NULL) AS threshold)"
    )
    rate_exprs = {
        "fpr": ratio("false_positives", "negatives_total"),
        "tpr": ratio("true_positives", "positives_total"),
    }
    return (
        cumulative_counts_by_score(scores_df, group_cols)
        .filter(f"{is_top_score} OR {is_step_change}")
        .selectExpr(
            "*",
            f"inline(if({is_top_score}, array({origin_sql}, {point_sql}), array({point_sql})))",
        )
        .select(
            *group_cols,
            "false_positives",
            "true_positives",
            "threshold",
            *aliased_columns(rate_exprs),
        )
    )


def precision_recall_curve(
    scores_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute precision and recall at every distinct score, with the group's average precision on each row."""
    predicted_positives = "positives_so_far + negatives_so_far"
    point_exprs = {
        "flagged": predicted_positives,
        "true_positives": "positives_so_far",
        "threshold": "score",
        "precision_score": ratio("positives_so_far", predicted_positives),
        "recall_score": ratio("positives_so_far", "positives_total"),
        "recall_gain": ratio("positives", "positives_total"),
    }
    curve_df = materialize(
        cumulative_counts_by_score(scores_df, group_cols).select(
            *group_cols, *aliased_columns(point_exprs)
        )
    )
    avg_precision_df = curve_df.groupBy(*group_cols).agg(
        F.expr("sum(precision_score * recall_gain) AS average_precision")
    )
    return curve_df.join(broadcast_if_small(avg_precision_df), list(group_cols)).drop(
        "recall_gain"
    )


def decile_lift(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute predicted churn, actual churn and lift per score decile. Tied scores share a decile."""
    higher_score_count = "positives_so_far + negatives_so_far - positives - negatives"
    decile = F.expr(
        f"int(1 + 10 * ({higher_score_count}) DIV (positives_total + negatives_total)) AS decile"
    )
    agg_exprs = {
        "cases": "sum(positives + negatives)",
        "churners": "sum(positives)",
        "mean_score": "sum(score * (positives + negatives)) / sum(positives + negatives)",
    }
    cumulative_df = cumulative_counts_by_score(scores_df, group_cols)
    deciles_df = cumulative_df.groupBy(
        *group_cols, "positives_total", "negatives_total", decile
    ).agg(*aliased_columns(agg_exprs))
    cumulative_churners = F.sum("churners").over(
        Window.partitionBy(*group_cols).orderBy("decile")
    )
    rate_exprs = {
        "churn_rate": "churners / cases",
        "lift": ratio(
            "churners / cases", "positives_total / (positives_total + negatives_total)"
        ),
        "captured_share": ratio("captured", "positives_total"),
    }
    return deciles_df.withColumn("captured", cumulative_churners).select(
        *group_cols, "decile", *agg_exprs, *aliased_columns(rate_exprs)
    )
