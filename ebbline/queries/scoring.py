"""Inference-only queries that apply the saved logistic models."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.functions.classification import BINARY_METRICS, CONFUSION_COUNTS
from ebbline.jobs.evaluate import evaluate_scores
from ebbline.jobs.score_history import backfill_scores, read_score_history
from ebbline.models.current import current_scores, build_target_list
from ebbline.models.linear import score_reasons, score_with_models
from ebbline.operators.feature_table import last_window_features
from ebbline.plans.materialize import new_scratch_path
from ebbline.queries import inputs
from ebbline.schemas import FEATURE_KEYS, LABEL


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the churn probability and class of every customer-window with each saved model."""
    scores = score_with_models(
        inputs.load_clipped_features_lazy(spark, data_dir),
        inputs.load_saved_models(spark, data_dir),
    )
    return scores.select("model_name", *FEATURE_KEYS, "score", "prediction", LABEL)


def score_current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers from the latest three months, whose outcomes are not yet known."""
    return current_scores(
        inputs.load_current_features(spark, data_dir),
        inputs.load_saved_models(spark, data_dir),
    )


def retention_target_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 current customers by revenue at risk for each saved model."""
    return build_target_list(score_current_customers(spark, data_dir))


def churn_score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three terms that most increase the score of each current customer predicted to churn."""
    return score_reasons(
        inputs.load_current_features(spark, data_dir),
        inputs.load_saved_models(spark, data_dir),
    )


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's metrics on the last window and write its confusion matrix, curve and JSON report."""
    output_dir = new_scratch_path(spark, "evaluation")
    models = inputs.load_saved_models(spark, data_dir)
    test_df = last_window_features(inputs.clean(spark, data_dir))
    evaluation = evaluate_scores(
        score_with_models(test_df, models), output_dir, metrics_folder=output_dir
    )
    return evaluation.summary.selectExpr(
        "model_name",
        "window_id",
        "cases AS test_rows",
        *CONFUSION_COUNTS,
        *BINARY_METRICS,
        "roc_auc"
    )


def score_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return each saved model's scores for every past month end, with outcomes where known."""
    history_path = new_scratch_path(spark, "score-history")
    backfill_scores(
        inputs.clean(spark, data_dir),
        inputs.load_saved_models(spark, data_dir),
        history_path,
    )
    return read_score_history(spark, history_path)
