"""Model training queries. They return no rows if a split is empty or the training data has only one class."""

import logging
from functools import partial, reduce

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.errors import NotEnoughDataError
from ebbline.evaluation.score_log import last_window
from ebbline.functions.classification import BINARY_METRICS, CONFUSION_COUNTS
from ebbline.jobs.registry import ModelRegistry
from ebbline.jobs.train import run_training
from ebbline.models import classifiers, experiments, segments
from ebbline.models.attribution import attribute_scores
from ebbline.models.classifiers import score_rows
from ebbline.models.current import (
    CURRENT_SCORE_TYPES,
    score_current_with_pipeline,
    fit_current_model,
)
from ebbline.models.logistic import RidgeLogistic
from ebbline.models.preparation import (
    IndicatorEncoder,
    model_inputs,
    scaling_statistics,
)
from ebbline.models.selection import fit_candidates, rank_models, select_model
from ebbline.models.training_set import TEST, TRAIN, VALIDATION, TimeSplit, TrainingSet
from ebbline.operators.feature_table import clipped_features
from ebbline.plans.concurrency import run_concurrently
from ebbline.plans.materialize import new_scratch_path
from ebbline.queries import inputs
from ebbline.queries.inputs import empty_on_insufficient_data
from ebbline.schemas import FEATURE_KEYS, LABEL, to_ddl
from ebbline.sources.csv_files import RESTORED_CSV_OPTIONS
from ebbline.sources.deliveries import CsvDelivery, Delivery, PreparedTable
from ebbline.sources.tables import empty_table, read_table, table_path

_SCORED_ROWS_SCHEMA = "customer_id string, window_id int, split_name string, churn int, score double, prediction int"
_VALIDATION_SCHEMA = (
    "train_rows bigint, validation_rows bigint, validation_auc double, is_best boolean"
)
_FLOW_TYPES = {
    "source": "string",
    "customer_id": "string",
    "window_id": "int",
    LABEL: "int",
    "dataset": "string",
    "accepted_lines": "bigint",
    "rejected_lines": "bigint",
    "model_name": "string",
    "score": "double",
    "prediction": "int",
    "test_auc": "double",
}


@empty_on_insufficient_data(
    "element_no int, feature string, value_count bigint, center double, deviation double, spread double"
)
def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mean and standard deviation used to scale each model input."""
    train_df = TimeSplit.of(inputs.load_clipped_features(spark, data_dir)).split(TRAIN)
    encoder = IndicatorEncoder().fit(train_df)
    return scaling_statistics(encoder.transform(train_df), model_inputs(encoder))


@empty_on_insufficient_data(_SCORED_ROWS_SCHEMA)
def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression and score the validation and test windows."""
    return _score_held_out(inputs.load_training_set(spark, data_dir), RidgeLogistic())


@empty_on_insufficient_data(_SCORED_ROWS_SCHEMA)
def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and score the validation and test windows."""
    return _score_held_out(
        inputs.load_training_set(spark, data_dir), classifiers.random_forest()
    )


@empty_on_insufficient_data(_SCORED_ROWS_SCHEMA)
def train_boosted_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train deep boosted trees with a high learning rate and score the validation and test windows."""
    return _score_held_out(
        inputs.load_training_set(spark, data_dir), classifiers.boosted_deep()
    )


@empty_on_insufficient_data(_SCORED_ROWS_SCHEMA)
def train_boosted_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train shallow boosted trees with a low learning rate and score the validation and test windows."""
    return _score_held_out(
        inputs.load_training_set(spark, data_dir), classifiers.boosted_light()
    )


@empty_on_insufficient_data(_SCORED_ROWS_SCHEMA)
def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a logistic model with its encoder and scaler, then score the held-out rows."""
    training = inputs.load_training_set(spark, data_dir)
    model = RidgeLogistic().fit(training.fitting_rows())
    model_path = new_scratch_path(spark, "model")
    training.preparation.followed_by(model).save(model_path)
    scores = score_rows(
        PipelineModel.load(model_path), training.features.split(VALIDATION, TEST)
    )
    return _select_score_columns(scores)


@empty_on_insufficient_data(to_ddl(CURRENT_SCORE_TYPES))
def train_and_score_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic model on all labelled windows and score customers from the latest three months."""
    model = fit_current_model(inputs.load_clipped_features(spark, data_dir))
    return score_current_with_pipeline(
        inputs.load_current_features(spark, data_dir), model, "logistic"
    )


@empty_on_insufficient_data(
    f"model_name string, list_position int, {_VALIDATION_SCHEMA}"
)
def train_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the four standard classifiers, report their validation ROC-AUC and flag the best one."""
    training = inputs.load_training_set(spark, data_dir)
    return select_model(training).ranking.selectExpr(
        "model_name", "list_position", *_validation_exprs(training)
    )


@empty_on_insufficient_data(
    f"max_depth int, learning_rate decimal(2,1), {_VALIDATION_SCHEMA}"
)
def tune_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search boosted tree depth and learning rate, reporting validation ROC-AUC and flagging the best pair."""
    training = inputs.load_training_set(spark, data_dir)
    ranking = experiments.tune_boosted_trees(training).ranking
    return ranking.selectExpr(
        "max_depth", "CAST(learning_rate AS DECIMAL(2,1))", *_validation_exprs(training)
    )


@empty_on_insufficient_data(
    "model_name string, rank_no int, test_rows bigint, test_churners bigint, true_negatives bigint, "
    "false_positives bigint, false_negatives bigint, true_positives bigint, accuracy double, "
    "precision_score double, recall_score double, f1_score double, roc_auc double"
)
def compare_trained_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the four standard classifiers on the test window and report their classification metrics."""
    training = inputs.load_training_set(spark, data_dir)
    return rank_models(fit_candidates(training), training.split(TEST)).selectExpr(
        "model_name",
        "rank_no",
        "cases AS test_rows",
        "churners AS test_churners",
        *CONFUSION_COUNTS,
        *BINARY_METRICS,
        "roc_auc",
    )


@empty_on_insufficient_data(
    "customer_id string, window_id int, churn int, model_name string, score double, prediction int, test_auc double"
)
def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw lines and score the test window with the saved and reloaded best model."""
    run = run_training(
        spark,
        table_path(data_dir, "invoice_lines"),
        new_scratch_path(spark, "training"),
    )
    test_auc = F.lit(run.evaluation.summary.first().roc_auc).cast("double")
    return run.evaluation.scores.withColumn("test_auc", test_auc)


def full_flow_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline separately on the CSV exports and the prepared lines, and union the scored test rows."""
    deliveries = {
        "csv": CsvDelivery(
            inputs.restore_export_folder(spark, data_dir), RESTORED_CSV_OPTIONS
        ),
        "table": PreparedTable(read_table(spark, data_dir, "prepared_lines")),
    }
    flows = [
        partial(_run_scoring_flow, spark, source, delivery)
        for source, delivery in deliveries.items()
    ]
    return reduce(DataFrame.union, run_concurrently(spark, flows))


def model_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register one logistic model version per window, promoting it only if it outperforms the production version."""
    features = inputs.load_clipped_features(spark, data_dir)
    registry = ModelRegistry(spark, new_scratch_path(spark, "registry"))
    registry.catch_up(features.filter(F.col("window_id") < last_window(features)))
    registry.catch_up(features)
    return registry.versions()


@empty_on_insufficient_data(
    "element_no int, feature string, weight double, odds_ratio double, objective double"
)
def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic model's coefficients, which show the features that drive churn."""
    return experiments.logistic_coefficients(inputs.load_training_set(spark, data_dir))


@empty_on_insufficient_data(
    "target_window int, train_rows bigint, test_rows bigint, test_churners bigint, "
    "test_log_loss double, test_auc double"
)
def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the logistic model, using each window in turn as the test set."""
    return experiments.walk_forward_backtest(
        inputs.load_clipped_features(spark, data_dir)
    )


@empty_on_insufficient_data(
    "dropped_group string, inputs_used int, validation_rows bigint, validation_log_loss double, validation_auc double"
)
def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how dropping each feature group affects the logistic model's validation metrics."""
    return experiments.feature_group_ablation(inputs.load_training_set(spark, data_dir))


@empty_on_insufficient_data(
    "customer_id string, window_id int, score double, base_value double, feature string, "
    "contribution double, importance double, importance_rank int"
)
def tree_model_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the boosted model's test scores into Shapley values and use them to rank feature importance."""
    training = inputs.load_training_set(spark, data_dir)
    model = classifiers.boosted_light().fit(training.fitting_rows())
    return attribute_scores(model, training.split(TEST), training.preparation.inputs)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer-windows into five k-means segments by recency, frequency and monetary value (RFM)."""
    return segments.customer_segments(clipped_features(inputs.clean(spark, data_dir)))


def _run_scoring_flow(
    spark: SparkSession, source: str, delivery: Delivery
) -> DataFrame:
    try:
        run = run_training(spark, delivery, new_scratch_path(spark, f"flow-{source}"))
    except NotEnoughDataError as error:
        logging.getLogger(__name__).warning(
            "The source %s has no rows: %s", source, error
        )
        return empty_table(spark, to_ddl(_FLOW_TYPES))
    run_metadata = {
        "source": source,
        "dataset": run.dataset.name,
        "accepted_lines": run.dataset.intake.accepted,
        "rejected_lines": run.dataset.intake.rejected,
        "test_auc": run.evaluation.summary.first().roc_auc,
    }
    metadata_columns = {
        name: F.lit(value).cast(_FLOW_TYPES[name])
        for name, value in run_metadata.items()
    }
    return run.evaluation.scores.withColumns(metadata_columns).select(*_FLOW_TYPES)


def _score_held_out(training: TrainingSet, estimator: Estimator) -> DataFrame:
    return _select_score_columns(
        score_rows(
            estimator.fit(training.fitting_rows()), training.split(VALIDATION, TEST)
        )
    )


def _select_score_columns(scores: DataFrame) -> DataFrame:
    return scores.select(*FEATURE_KEYS, "split_name", LABEL, "score", "prediction")


def _validation_exprs(training: TrainingSet) -> list[str]:
    return [
        f"{training.train_size.rows}L AS train_rows",
        "cases AS validation_rows",
        "roc_auc AS validation_auc",
        "rank_no = 1 AS is_best",
    ]
