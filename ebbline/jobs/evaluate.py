"""Evaluate saved models on the test window and write the results as tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.evaluation.comparison import summarize
from ebbline.evaluation.decisions import confusion_matrix
from ebbline.evaluation.documents import write_metrics_json
from ebbline.evaluation.ranking import roc_curve
from ebbline.evaluation.score_log import BY_MODEL, last_window
from ebbline.models.classifiers import score_rows
from ebbline.models.linear import LinearModel, score_with_models
from ebbline.plans.concurrency import run_concurrently
from ebbline.plans.materialize import materialize
from ebbline.schemas import FEATURE_KEYS, LABEL
from ebbline.sources.tables import table_path, write_table


@dataclass(frozen=True)
class Evaluation:
    """The scored test rows, one summary row per model, and the paths of the output tables and JSON metrics."""

    scores: DataFrame
    summary: DataFrame
    confusion_matrix: str
    roc_curve: str
    metrics: str | None


def evaluate_linear_models(
    features: DataFrame,
    models: Sequence[LinearModel],
    output_folder: str,
    metrics_folder: str | None = None,
    test_window: int | None = None,
) -> Evaluation:
    """Evaluate models from a coefficient table on one window of clipped features, by default the latest."""
    return evaluate_scores(
        score_with_models(_filter_to_window(features, test_window), models),
        output_folder,
        metrics_folder,
    )


def evaluate_stored_model(
    features: DataFrame,
    model_path: str,
    model_name: str,
    output_folder: str,
    metrics_folder: str | None = None,
    test_window: int | None = None,
) -> Evaluation:
    """Load a model saved by the training job and evaluate it on one window, by default the latest."""
    scores = score_rows(
        PipelineModel.load(model_path), _filter_to_window(features, test_window)
    )
    return evaluate_scores(
        scores.withColumn("model_name", F.lit(model_name)),
        output_folder,
        metrics_folder,
    )


def evaluate_scores(
    scores: DataFrame, output_folder: str, metrics_folder: str | None = None
) -> Evaluation:
    """Write each model's confusion matrix and ROC curve, plus JSON metrics if ``metrics_folder`` is set."""
    scores = materialize(
        scores.select(*FEATURE_KEYS, LABEL, *BY_MODEL, "score", "prediction")
    )
    scored = scores.withColumnRenamed(LABEL, "outcome")
    summary, roc_path = run_concurrently(
        scores.sparkSession,
        [
            lambda: materialize(summarize(scored, [*BY_MODEL, "window_id"])),
            lambda: write_table(
                roc_curve(scored, BY_MODEL), table_path(output_folder, "roc_curve")
            ),
        ],
    )
    matrix_path = write_table(
        confusion_matrix(summary, BY_MODEL),
        table_path(output_folder, "confusion_matrix"),
    )
    metrics_path = (
        None if metrics_folder is None else write_metrics_json(summary, metrics_folder)
    )
    return Evaluation(scores, summary, matrix_path, roc_path, metrics_path)


def _filter_to_window(features: DataFrame, window_id: int | None) -> DataFrame:
    return features.filter(
        F.col("window_id")
        == (last_window(features) if window_id is None else window_id)
    )
