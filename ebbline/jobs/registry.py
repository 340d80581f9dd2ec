"""Retrain as labels become available, and promote a challenger model only if it beats the champion."""

from functools import partial

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.models.logistic import RidgeLogistic
from ebbline.models.selection import rank_models
from ebbline.models.training_set import (
    WindowSize,
    fit_pipeline,
    sum_window_sizes,
    window_sizes,
)
from ebbline.plans.concurrency import run_concurrently
from ebbline.sources.storage import join_path, replace_folder
from ebbline.sources.tables import overwrite_partitions, read_or_empty

VERSION_TYPES = {
    "window_id": "int",
    "train_rows": "bigint",
    "validation_rows": "bigint",
    "challenger_auc": "double",
    "champion_window": "int",
    "champion_auc": "double",
    "promoted": "boolean",
}


class ModelRegistry:
    """A registry with one model per window in ``<folder>/models`` and their metrics in ``<folder>/versions``.

    Each version is trained on all earlier windows and validated on its own. Its row is written after the model and
    serves as a commit marker, so an interrupted or repeated run never duplicates or modifies a version.
    """

    def __init__(
        self, spark: SparkSession, folder: str, classifier: Estimator | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.classifier = classifier or RidgeLogistic()

    def versions(self) -> DataFrame:
        """Return all registered versions."""
        return read_or_empty(
            self.spark, join_path(self.folder, "versions"), VERSION_TYPES
        )

    def in_service(self) -> int | None:
        """Return the window id of the latest promoted version, or None if there is none."""
        return self.versions().filter("promoted").agg(F.max("window_id")).first()[0]

    def location(self, window_id: int) -> str:
        """Return the path of a version's saved pipeline (encoder, scaler and classifier)."""
        return join_path(self.folder, "models", f"window_{window_id}")

    def catch_up(self, features: DataFrame) -> list[int]:
        """Train and register a model for each window of clipped features newer than the latest version.

        Returns the registered window ids. A window is skipped unless the windows before it contain both classes.
        """
        sizes = window_sizes(features)
        latest_window = self.versions().agg(F.max("window_id")).first()[0]
        train_sizes = {
            w: sum_window_sizes(size for earlier, size in sizes.items() if earlier < w)
            for w in sizes
        }
        pending = [
            w
            for w in sizes
            if (latest_window is None or w > latest_window)
            and train_sizes[w].has_both_classes
        ]
        challengers = run_concurrently(
            self.spark,
            [partial(self._fit, features, w, train_sizes[w]) for w in pending],
        )
        for window_id, challenger in zip(pending, challengers):
            counts = {
                "train_rows": train_sizes[window_id].rows,
                "validation_rows": sizes[window_id].rows,
            }
            comparison = self._contest(
                challenger, features.filter(F.col("window_id") == window_id)
            )
            self._register({"window_id": window_id, **counts, **comparison})
        return pending

    def _fit(
        self, features: DataFrame, window_id: int, train_size: WindowSize
    ) -> PipelineModel:
        model = fit_pipeline(
            features.filter(F.col("window_id") < window_id), train_size, self.classifier
        )
        replace_folder(self.spark, self.location(window_id), model.save)
        return model

    def _contest(
        self, challenger: PipelineModel, validation: DataFrame
    ) -> dict[str, object]:
        models = {"challenger": challenger}
        champion_window = self.in_service()
        if champion_window is not None:
            models["champion"] = PipelineModel.load(self.location(champion_window))
        auc_by_model = dict(
            rank_models(models, validation).select("model_name", "roc_auc").collect()
        )
        new_auc = auc_by_model["challenger"]
        old_auc = auc_by_model.get("champion")
        promoted = champion_window is None or (
            None not in (new_auc, old_auc) and new_auc > old_auc
        )
        return {
            "challenger_auc": new_auc,
            "champion_window": champion_window,
            "champion_auc": old_auc,
            "promoted": promoted,
        }

    def _register(self, version: dict[str, object]) -> None:
        values = [
            F.lit(version[name]).cast(sql_type).alias(name)
            for name, sql_type in VERSION_TYPES.items()
        ]
        overwrite_partitions(
            self.spark.range(1).select(*values),
            join_path(self.folder, "versions"),
            "window_id",
        )
