"""Feature preprocessing for classifiers, implemented as persistable ``pyspark.ml`` stages.

MLlib's built-in stages are unsuitable: its encoder requires integer category indices, while a clipped month can be
fractional, and its scaler uses the sample standard deviation and cannot skip missing values.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.errors import NotEnoughDataError
from ebbline.functions.numeric import as_measurement, population_stddev, mean
from ebbline.functions.sql import (
    with_sql_columns,
    double_literal,
    name_at,
    aliased_columns,
    quote,
)
from ebbline.schemas import MONTH_FEATURE, NUMERIC_FEATURES
from ebbline.sources.storage import replace_folder

FEATURE_VECTOR = "features"
MAX_CATEGORIES = 10_000


class IndicatorEncoderModel(
    Model, HasInputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Replaces a numeric column with one 0/1 column per category. Unseen values are encoded as all zeros."""

    categories = Param(
        Params._dummy(), "categories", "the values seen in fitting, ascending"
    )

    @property
    def indicators(self) -> dict[str, float]:
        """Mapping from indicator column name to category, e.g. ``month_frecuency_3_5`` to 3.5."""
        return {
            f"{self.getInputCol()}_{repr(value).removesuffix('.0').replace('.', '_')}": value
            for value in self.getOrDefault(self.categories)
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_col = self.getInputCol()
        indicator_exprs = {
            name: f"double({quote(input_col)} <=> {double_literal(value)})"
            for name, value in self.indicators.items()
        }
        return with_sql_columns(dataset, indicator_exprs).drop(input_col)


class IndicatorEncoder(
    Estimator, HasInputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """One-hot encodes a numeric column, keeping all categories in ascending order."""

    def __init__(self, input_col: str = MONTH_FEATURE) -> None:
        super().__init__()
        self._set(inputCol=input_col)

    def _fit(self, dataset: DataFrame) -> IndicatorEncoderModel:
        input_col = self.getInputCol()
        distinct_values = (
            dataset.selectExpr(f"{as_measurement(input_col)} AS value")
            .dropna()
            .distinct()
        )
        categories = [
            row.value
            for row in distinct_values.orderBy("value").take(MAX_CATEGORIES + 1)
        ]
        if len(categories) > MAX_CATEGORIES:
            raise ValueError(
                f"{input_col} has over {MAX_CATEGORIES} distinct values, so it is not a category"
            )
        return IndicatorEncoderModel()._set(inputCol=input_col, categories=categories)


class PopulationScalerModel(
    Model, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Standardizes columns and assembles them into a vector. Missing values are imputed as 0, the fitted mean."""

    centers = Param(
        Params._dummy(),
        "centers",
        "the mean of each input; null for an input without values",
    )
    spreads = Param(Params._dummy(), "spreads", "the divisor of each input")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaling_params = zip(
            self.getInputCols(),
            self.getOrDefault(self.centers),
            self.getOrDefault(self.spreads),
        )
        scaled = F.expr(
            f"array({', '.join(self._scale(*params) for params in scaling_params)})"
        )
        return dataset.withColumn(self.getOutputCol(), array_to_vector(scaled))

    @staticmethod
    def _scale(input_col: str, center: float | None, spread: float) -> str:
        if center is None:
            return "0D"
        return f"coalesce(({as_measurement(input_col)} - {double_literal(center)}) / {double_literal(spread)}, 0D)"


class PopulationScaler(
    Estimator, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Standardizes features using the mean and population standard deviation."""

    def __init__(
        self,
        input_cols: Sequence[str] = NUMERIC_FEATURES,
        output_col: str = FEATURE_VECTOR,
    ) -> None:
        super().__init__()
        self._set(inputCols=list(input_cols), outputCol=output_col)

    def _fit(self, dataset: DataFrame) -> PopulationScalerModel:
        statistics = sorted(scaling_statistics(dataset, self.getInputCols()).collect())
        if not statistics:
            raise NotEnoughDataError("A scaler cannot be fitted on no rows")
        return PopulationScalerModel()._set(
            inputCols=self.getInputCols(),
            outputCol=self.getOutputCol(),
            centers=[row.center for row in statistics],
            spreads=[row.spread for row in statistics],
        )


def scaling_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its count, mean, standard deviation and scaling divisor (``spread``)."""
    unpivoted = df.selectExpr(
        f"posexplode(array({', '.join(map(as_measurement, columns))})) AS (slot, value)"
    )
    agg_exprs = {
        "value_count": "count(value)",
        "center": mean("value"),
        "deviation": population_stddev("value"),
    }
    return (
        unpivoted.groupBy("slot")
        .agg(*aliased_columns(agg_exprs))
        .select(
            F.expr("slot + 1 AS element_no"),
            name_at(columns, "slot").alias("feature"),
            *agg_exprs,
            F.expr("if(deviation > 0, deviation, 1D) AS spread"),
        )
    )


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing stages: a month encoder followed by a scaler."""

    encoder: IndicatorEncoderModel
    scaler: PopulationScalerModel

    @classmethod
    def fit(cls, train_df: DataFrame) -> "Preparation":
        """Fit the encoder and scaler on clipped feature rows."""
        encoder = IndicatorEncoder().fit(train_df)
        return cls(
            encoder,
            PopulationScaler(model_inputs(encoder)).fit(encoder.transform(train_df)),
        )

    @classmethod
    def load(cls, encoder_path: str, scaler_path: str) -> "Preparation":
        """Load the encoder and scaler written by ``save``."""
        return cls(
            IndicatorEncoderModel.load(encoder_path),
            PopulationScalerModel.load(scaler_path),
        )

    def save(self, encoder_path: str, scaler_path: str) -> None:
        """Save the encoder and scaler. Each replaces its previous version only after it is fully written."""
        replace_folder(SparkSession.active(), encoder_path, self.encoder.save)
        replace_folder(SparkSession.active(), scaler_path, self.scaler.save)

    @property
    def inputs(self) -> list[str]:
        """Feature names, in feature vector order."""
        return self.scaler.getInputCols()

    def transform(self, features: DataFrame) -> DataFrame:
        """Add the feature vector to clipped feature rows."""
        return self.scaler.transform(self.encoder.transform(features))

    def followed_by(self, classifier: Model) -> PipelineModel:
        """Combine both stages and the classifier into a persistable pipeline that scores clipped feature rows."""
        return PipelineModel([self.encoder, self.scaler, classifier])


def model_inputs(encoder: IndicatorEncoderModel) -> list[str]:
    """Return the numeric feature names followed by the month indicator names."""
    return [*NUMERIC_FEATURES, *encoder.indicators]
