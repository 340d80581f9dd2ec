"""Ridge logistic regression that uses PCA to converge in fewer passes over the data.

Many features are highly collinear, and on such inputs MLlib's optimizer needs well over a hundred passes.
Rotating the inputs onto their principal components decorrelates them without changing the penalty or the scores
at the optimum, so the optimizer reaches the same solution about ten times faster.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PCA, VectorSlicer
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from ebbline.models.preparation import FEATURE_VECTOR
from ebbline.schemas import LABEL

MAX_ITERATIONS = 1000

# Components below this explained variance ratio contain only rounding noise, so their optimal weight is 0.
_MIN_VARIANCE = 1e-13


class RidgeLogistic(Estimator):
    """Minimizes the total log loss plus half the sum of squared weights. The intercept is not regularized.

    Constant features and features at the ``ignored`` indices are excluded.
    """

    def __init__(self, ignored: Sequence[int] = ()) -> None:
        super().__init__()
        self.ignored = frozenset(ignored)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        summary = Summarizer.metrics("count", "min", "max").summary(
            dataset[FEATURE_VECTOR]
        )
        row_count, mins, maxs = dataset.select(summary).first()[0]
        indices = [i for i in range(len(mins)) if i not in self.ignored]
        feature_slicer = _build_slicer(
            FEATURE_VECTOR,
            "varying_inputs",
            [i for i in indices if mins[i] < maxs[i]] or indices[:1],
        )

        pca = PCA(
            k=len(feature_slicer.getIndices()),
            inputCol="varying_inputs",
            outputCol="all_axes",
        )
        pca = pca.fit(feature_slicer.transform(dataset))
        component_indices = [
            i
            for i, variance_ratio in enumerate(pca.explainedVariance)
            if variance_ratio > _MIN_VARIANCE
        ]
        stages = [
            feature_slicer,
            pca,
            _build_slicer("all_axes", "axes", component_indices or [0]),
        ]

        # MLlib averages the loss over rows, so divide the penalty by the row count.
        regression = LogisticRegression(
            featuresCol="axes",
            labelCol=LABEL,
            regParam=1 / row_count,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=1e-7,
        )
        return PipelineModel(
            [*stages, regression.fit(PipelineModel(stages).transform(dataset))]
        )


def get_intercept_and_weights(
    model: PipelineModel, num_features: int
) -> tuple[float, np.ndarray]:
    """Return the intercept of a fitted ``RidgeLogistic`` and its weights in the original feature space."""
    feature_slicer, pca, component_slicer, regression = model.stages
    weights = np.zeros(num_features)
    weights[feature_slicer.getIndices()] = (
        pca.pc.toArray()[:, component_slicer.getIndices()]
        @ regression.coefficients.toArray()
    )
    return regression.intercept, weights


def _build_slicer(input_col: str, output_col: str, indices: list[int]) -> VectorSlicer:
    return VectorSlicer(inputCol=input_col, outputCol=output_col, indices=indices)
