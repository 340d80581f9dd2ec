"""Binary classification metrics: confusion matrices, classification reports and threshold sweeps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.classification import (
    BINARY_METRICS,
    CONFUSION_COUNTS,
    class_metrics,
)
from ebbline.functions.numeric import fraction_sort_key
from ebbline.functions.sql import with_sql_columns, aliased_columns

_CONFUSION_MATRIX_STACK = """stack(4,
    0, 0, true_negatives,
    0, 1, false_positives,
    1, 0, false_negatives,
    1, 1, true_positives
) AS (actual, predicted, cases)"""

_CLASS_COUNTS_STACK = """stack(2,
    '0', true_negatives, false_negatives, false_positives,
    '1', true_positives, false_positives, false_negatives
) AS (entry, hits, false_alarms, misses)"""


def confusion_counts(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per group with its four confusion counts."""
    return scores_df.groupBy(*group_cols).agg(*aliased_columns(CONFUSION_COUNTS))


def binary_metrics(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion counts, accuracy, and the churn class's precision, recall and F1 per group."""
    return with_sql_columns(confusion_counts(scores_df, group_cols), BINARY_METRICS)


def confusion_matrix(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts into four rows per group, including zero counts."""
    return counts_df.selectExpr(*group_cols, _CONFUSION_MATRIX_STACK)


def classification_report(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute per-class precision, recall, F1 and support from confusion counts, plus macro and weighted averages.

    A class that is neither observed nor predicted is excluded from both the report and the averages.
    """
    metric_exprs = class_metrics("hits", "false_alarms", "misses")
    per_class_df = (
        counts_df.selectExpr(
            *group_cols,
            f"{BINARY_METRICS['accuracy']} AS accuracy",
            _CLASS_COUNTS_STACK,
        )
        .filter("hits + false_alarms + misses > 0")
        .select(
            *group_cols,
            "accuracy",
            "entry",
            *aliased_columns({**metric_exprs, "support": "hits + misses"}),
        )
    )
    # Every report entry is a weighted mean over classes; a per-class entry averages over a single class.
    weights_sql = "stack(3, entry, 1L, 'macro avg', 1L, 'weighted avg', support) AS (entry, weight)"
    mean_exprs = {name: f"sum({name} * weight) / sum(weight)" for name in metric_exprs}
    return (
        per_class_df.selectExpr(
            *group_cols, "accuracy", *metric_exprs, "support", weights_sql
        )
        .groupBy(*group_cols, "entry")
        .agg(
            *aliased_columns(
                {**mean_exprs, "support": "sum(support)", "accuracy": "max(accuracy)"}
            )
        )
    )


def threshold_sweep(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``binary_metrics`` at every threshold from 0 to 100 percent, and flag the best by F1.

    Each row is counted once, at the lowest threshold where it is predicted negative. Cumulative sums over
    the 101 thresholds then give the confusion counts.
    """
    nearest_percent = "int(score * 100 + 0.5D)"
    first_negative_threshold = (
        f"{nearest_percent} + int(score > {nearest_percent} / 100D)"
    )
    counts_df = scores_df.groupBy(
        *group_cols, F.expr(f"{first_negative_threshold} AS cutoff_percent")
    ).agg(
        F.expr(
            "struct(count_if(outcome = 0) AS negatives, count_if(outcome = 1) AS positives) AS counts"
        )
    )
    thresholds_df = (
        counts_df.groupBy(*group_cols)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(cutoff_percent, counts))) AS counts"
            )
        )
        .selectExpr("*", "explode(sequence(0, 100)) AS cutoff_percent")
    )

    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy("cutoff_percent")
    negatives = F.expr("coalesce(counts[cutoff_percent].negatives, 0)")
    positives = F.expr("coalesce(counts[cutoff_percent].positives, 0)")
    confusion_df = thresholds_df.select(
        *group_cols,
        "cutoff_percent",
        F.sum(negatives).over(cumulative_window).alias("true_negatives"),
        (
            F.sum(negatives).over(group_window)
            - F.sum(negatives).over(cumulative_window)
        ).alias("false_positives"),
        F.sum(positives).over(cumulative_window).alias("false_negatives"),
        (
            F.sum(positives).over(group_window)
            - F.sum(positives).over(cumulative_window)
        ).alias("true_positives"),
    )
    f1_denominator = (
        "greatest(2 * true_positives + false_positives + false_negatives, 1)"
    )
    f1_sort_key = F.expr(fraction_sort_key("2 * true_positives", f1_denominator))
    f1_rank = F.row_number().over(
        group_window.orderBy(f1_sort_key.desc(), "cutoff_percent")
    )
    return with_sql_columns(confusion_df, BINARY_METRICS).withColumn(
        "is_best", f1_rank == 1
    )
