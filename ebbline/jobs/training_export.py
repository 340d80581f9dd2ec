"""Export model-ready train, validation and test sets with their fitted preprocessing stages."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from ebbline.jobs.etl import FeatureDataset
from ebbline.models.preparation import FEATURE_VECTOR
from ebbline.models.training_set import SPLITS, TrainingSet
from ebbline.plans.concurrency import run_concurrently
from ebbline.sources.tables import write_table


@dataclass(frozen=True)
class TrainingSetPaths:
    """The output paths of the three splits and the fitted encoder and scaler."""

    train: str
    validation: str
    test: str
    encoder: str
    scaler: str


def export_training_set(
    features: DataFrame,
    output_folder: str,
    period: str,
    target_window: int | None = None,
) -> TrainingSetPaths:
    """Split clipped features by time, preprocess them and write the outputs to paths that include ``period``.

    Features are written as plain arrays so that any Parquet reader can load them. Earlier outputs are overwritten.

    Raises:
        NotEnoughDataError: If a split is empty, in which case nothing is written.
    """
    training_set = TrainingSet.build(features, target_window)
    dataset = FeatureDataset(output_folder, period)

    def write_split(name: str) -> str:
        split_df = training_set.split(name).withColumn(
            FEATURE_VECTOR, vector_to_array(FEATURE_VECTOR)
        )
        return write_table(split_df, f"{dataset.artifact(name)}.parquet")

    split_paths = run_concurrently(
        features.sparkSession, [partial(write_split, name) for name in SPLITS]
    )
    paths = TrainingSetPaths(
        *split_paths, dataset.artifact("encoder"), dataset.artifact("scaler")
    )
    training_set.preparation.save(paths.encoder, paths.scaler)
    return paths
