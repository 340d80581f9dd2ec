"""A table of model metrics, partitioned by scoring date."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.evaluation.comparison import summarize
from ebbline.evaluation.score_log import BY_MODEL, filter_valid_scores, with_run_date
from ebbline.sources.tables import overwrite_partitions, read_or_empty

_TYPES = {
    "run_date": "date",
    "model_name": "string",
    "metric": "string",
    "metric_value": "double",
}

_METRICS = """stack(5,
    'accuracy', accuracy,
    'precision', precision_score,
    'recall', recall_score,
    'f1', f1_score,
    'roc_auc', roc_auc
) AS (metric, metric_value)"""


def record_metrics(score_log: DataFrame, path: str) -> None:
    """Write metrics for each run date in ``score_log``, which must contain all rows for those dates.

    Existing partitions for those dates are overwritten; other partitions are left unchanged.
    """
    keys = ["run_date", *BY_MODEL]
    metrics = summarize(with_run_date(filter_valid_scores(score_log)), keys).selectExpr(
        *keys, _METRICS
    )
    overwrite_partitions(metrics, path, "run_date")


def read_metrics_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the metrics history, with one row per run date, model and metric."""
    return read_or_empty(spark, path, _TYPES)
