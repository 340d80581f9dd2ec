"""Queries that evaluate models from the score log. Scores are pooled across windows unless stated otherwise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.evaluation import comparison, decisions, ranking
from ebbline.evaluation.calibration import recalibration_report
from ebbline.evaluation.documents import read_metrics_json, write_metrics_json
from ebbline.evaluation.score_log import BY_MODEL, with_run_date
from ebbline.jobs.metrics_history import read_metrics_history, record_metrics
from ebbline.plans.materialize import new_scratch_path
from ebbline.queries import inputs
from ebbline.sources.tables import read_table


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each model and window."""
    return ranking.roc_auc(
        inputs.scores(spark, data_dir).filter("window_id IS NOT NULL"),
        [*BY_MODEL, "window_id"],
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC-AUC to within 0.005 in a single pass."""
    return ranking.approx_roc_auc(inputs.scores(spark, data_dir), BY_MODEL)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve, dropping redundant points."""
    return ranking.roc_curve(inputs.scores(spark, data_dir), BY_MODEL)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall at every distinct score, and its average precision."""
    return ranking.precision_recall_curve(inputs.scores(spark, data_dir), BY_MODEL)


def score_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute predicted and actual churn, lift and cumulative capture per model and score decile."""
    return ranking.decile_lift(inputs.scores(spark, data_dir), BY_MODEL)


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion counts and accuracy, plus precision, recall and F1 for the churn class."""
    return decisions.binary_metrics(inputs.scores(spark, data_dir), BY_MODEL)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by actual and predicted class."""
    return decisions.confusion_matrix(binary_metrics(spark, data_dir), BY_MODEL)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall, F1 and support per class, with macro and weighted averages."""
    return decisions.classification_report(binary_metrics(spark, data_dir), BY_MODEL)


def decision_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model at decision thresholds in 1% steps and flag the threshold with the best F1."""
    return decisions.threshold_sweep(inputs.scores(spark, data_dir), BY_MODEL)


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the candidate model with the highest ROC-AUC in the validation window."""
    candidates_df = read_table(spark, data_dir, "model_candidates")
    return comparison.best_logged_model(inputs.scores(spark, data_dir), candidates_df)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidate models by ROC-AUC in the test window."""
    candidates_df = read_table(spark, data_dir, "model_candidates")
    return comparison.logged_leaderboard(inputs.scores(spark, data_dir), candidates_df)


def score_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's Brier score in the last window, before and after recalibrating on earlier windows."""
    return recalibration_report(inputs.scores(spark, data_dir))


def metrics_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each model's metrics to a JSON document and read them back."""
    summaries = comparison.summarize(inputs.scores(spark, data_dir))
    return read_metrics_json(
        spark, write_metrics_json(summaries, new_scratch_path(spark, "metrics"))
    )


def metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date-partitioned metrics table by backfilling earlier run dates, then adding the latest run."""
    output_path = new_scratch_path(spark, "metrics-history")
    scores_df = with_run_date(inputs.scores(spark, data_dir))
    latest_run_date = F.lit(scores_df.agg(F.max("run_date")).first()[0])
    record_metrics(scores_df.filter(F.col("run_date") < latest_run_date), output_path)
    record_metrics(scores_df.filter(F.col("run_date") == latest_run_date), output_path)
    return read_metrics_history(spark, output_path)
