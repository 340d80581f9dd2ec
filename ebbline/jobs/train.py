"""The end-to-end training pipeline: feature generation, training, model selection and evaluation."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.sql import SparkSession

from ebbline.config import DEFAULT_CONFIG, ChurnConfig
from ebbline.jobs.etl import FeatureDataset, run_etl
from ebbline.jobs.evaluate import Evaluation, evaluate_stored_model
from ebbline.models.selection import SelectionResult, select_model
from ebbline.models.training_set import TrainingSet
from ebbline.sources.deliveries import Delivery
from ebbline.sources.storage import (
    DEFAULT_STORE_CONFIG,
    ObjectStoreConfig,
    join_path,
    replace_folder,
    write_checkpoint,
)


@dataclass(frozen=True)
class TrainingRun:
    """The outputs of a training run. The model at ``model_location`` includes its encoder and scaler."""

    dataset: FeatureDataset
    selection: SelectionResult
    model_location: str
    evaluation: Evaluation


def run_training(
    spark: SparkSession,
    source: Delivery | str,
    output_folder: str,
    config: ChurnConfig = DEFAULT_CONFIG,
    candidates: Mapping[str, Estimator] | None = None,
    target_window: int | None = None,
    output_storage: ObjectStoreConfig = DEFAULT_STORE_CONFIG,
) -> TrainingRun:
    """Call ``run_etl`` on CSV files, Parquet files or a prepared table, then ``train_on_dataset`` on the result."""
    dataset = run_etl(
        spark, source, output_folder, config, output_storage=output_storage
    )
    return train_on_dataset(spark, dataset, candidates, target_window)


def train_on_dataset(
    spark: SparkSession,
    dataset: FeatureDataset,
    candidates: Mapping[str, Estimator] | None = None,
    target_window: int | None = None,
) -> TrainingRun:
    """Select the best candidate, save it next to the dataset, reload it and evaluate it on the test window.

    Outputs from an earlier run on the same period are overwritten. In the evaluation folder's ``run.json``,
    ``complete`` is true only when all outputs come from the same run.

    Raises:
        NotEnoughDataError: If a split is empty or the training rows contain only one class.
    """
    features = dataset.read(spark)
    training_set = TrainingSet.build(features, target_window)
    selection = select_model(training_set, candidates)

    model_path = dataset.artifact("model")
    report_folder = dataset.artifact("evaluation")
    status_path = join_path(report_folder, "run.json")
    write_checkpoint(spark, status_path, {"complete": False})
    replace_folder(
        spark,
        model_path,
        training_set.preparation.followed_by(selection.best_model).save,
    )
    evaluation = evaluate_stored_model(
        features,
        model_path,
        selection.best_name,
        report_folder,
        metrics_folder=report_folder,
        test_window=target_window,
    )
    write_checkpoint(
        spark,
        status_path,
        {"complete": True, "model_name": selection.best_name, "model": model_path},
    )
    return TrainingRun(dataset, selection, model_path, evaluation)
