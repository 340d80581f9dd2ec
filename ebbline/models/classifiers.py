"""Default candidate classifiers and scoring with a fitted model."""

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.config import SEED
from ebbline.functions.classification import PREDICTION
from ebbline.models.boosting import boost_in_blocks, fits_in_blocks
from ebbline.models.logistic import RidgeLogistic
from ebbline.schemas import LABEL

# Below this row count, Python task startup overhead outweighs the gain from vectorized column operations.
MIN_ROWS_FOR_BLOCKS = 100_000


def random_forest(trees: int = 100, max_depth: int = 10) -> RandomForestClassifier:
    """Create a random forest of deep trees. The depth limit bounds model size regardless of dataset size."""
    return RandomForestClassifier(
        labelCol=LABEL,
        numTrees=trees,
        featureSubsetStrategy="sqrt",
        maxDepth=max_depth,
        cacheNodeIds=True,
        # Disable checkpointing: depth bounds the lineage, and a checkpoint would write a node ID per row and tree.
        checkpointInterval=-1,
        seed=SEED,
    )


class BlockGBTClassifier(GBTClassifier):
    """A ``GBTClassifier`` that trains on blocks of binned columns when the dataset is large."""

    def settings_for(self, row_count: int) -> GBTClassifier:
        """Return the estimator configured for a dataset with ``row_count`` rows."""
        return self

    def uses_blocks(self, dataset: DataFrame, row_count: int) -> bool:
        """Return whether training on this dataset uses ``boost_in_blocks``."""
        return row_count >= MIN_ROWS_FOR_BLOCKS and fits_in_blocks(self, dataset)

    def _fit(self, dataset: DataFrame) -> GBTClassificationModel:
        estimator = self.settings_for(row_count := dataset.count())
        if self.uses_blocks(dataset, row_count):
            return boost_in_blocks([estimator], dataset, row_count)[0]
        return GBTClassifier._fit(estimator, dataset)


class CappedLeafGBTClassifier(BlockGBTClassifier):
    """A GBT classifier whose minimum leaf size is the smaller of a fraction of the rows and a fixed row count."""

    def settings_for(self, row_count: int) -> GBTClassifier:
        """Return a copy with the stricter of the two leaf size limits disabled."""
        use_fraction = (
            self.getMinWeightFractionPerNode() * row_count
            < self.getMinInstancesPerNode()
        )
        return self.copy(
            {self.minInstancesPerNode: 1}
            if use_fraction
            else {self.minWeightFractionPerNode: 0.0}
        )


def boosted_deep(
    trees: int = 100,
    max_depth: int = 6,
    learning_rate: float = 0.3,
    leaf_share: float = 0.02,
    leaf_rows: int = 500,
) -> GBTClassifier:
    """Create a GBT classifier with deep trees and a high learning rate.

    MLlib does not regularize leaf values, so a minimum leaf size limits overfitting: ``leaf_rows`` rows, or the
    fraction ``leaf_share`` of the dataset if that is smaller.
    """
    return CappedLeafGBTClassifier(
        labelCol=LABEL,
        maxIter=trees,
        maxDepth=max_depth,
        stepSize=learning_rate,
        minWeightFractionPerNode=leaf_share,
        minInstancesPerNode=leaf_rows,
        seed=SEED,
    )


def boosted_light(trees: int = 100) -> GBTClassifier:
    """Create a GBT classifier with shallow trees and a low learning rate."""
    return BlockGBTClassifier(
        labelCol=LABEL,
        maxIter=trees,
        maxDepth=5,
        stepSize=0.1,
        minInstancesPerNode=20,
        seed=SEED,
    )


def default_candidates() -> dict[str, Estimator]:
    """Return the four classifiers compared by default, in candidate order."""
    return {
        "logistic": RidgeLogistic(),
        "random_forest": random_forest(),
        "boosted_deep": boosted_deep(),
        "boosted_light": boosted_light(),
    }


def score_rows(model: Transformer, rows: DataFrame) -> DataFrame:
    """Add ``score`` (the churn probability) and the ``prediction`` derived from it."""
    scored = model.transform(rows)
    passthrough_cols = [name for name in rows.columns if name in scored.columns]
    with_score = scored.select(
        *passthrough_cols, vector_to_array("probability")[1].alias("score")
    )
    return with_score.withColumn("prediction", F.expr(PREDICTION))
