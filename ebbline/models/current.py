"""Score the output of ``build_current_features`` and rank customers for outreach."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.numeric import ratio
from ebbline.functions.sql import with_sql_columns
from ebbline.models.classifiers import score_rows
from ebbline.models.linear import LinearModel, score_with_models
from ebbline.models.logistic import RidgeLogistic
from ebbline.models.training_set import fit_pipeline, sum_window_sizes, window_sizes
from ebbline.plans.materialize import materialize
from ebbline.plans.ordered import top_n_per_group
from ebbline.schemas import NUMERIC_FEATURES

CURRENT_SCORE_TYPES = {
    "model_name": "string",
    "customer_id": "string",
    "as_of": "date",
    "total_value_obs": "decimal(38,4)",
    "score": "double",
    "prediction": "int",
}


def current_scores(
    current_features: DataFrame, models: Sequence[LinearModel]
) -> DataFrame:
    """Score each customer with each linear model, including the customer's exact value for the period."""
    return _select_score_columns(score_with_models(current_features, models))


def fit_current_model(features: DataFrame) -> PipelineModel:
    """Fit a preprocessing and logistic regression pipeline on all labelled windows to score current customers.

    ``customer_longevity`` is excluded because it is not available at scoring time.
    """
    classifier = RidgeLogistic(ignored=[NUMERIC_FEATURES.index("customer_longevity")])
    return fit_pipeline(
        features, sum_window_sizes(window_sizes(features).values()), classifier
    )


def score_current_with_pipeline(
    current_features: DataFrame, model: PipelineModel, model_name: str
) -> DataFrame:
    """Score current customers with a fitted pipeline, returning the same columns as ``current_scores``."""
    return _select_score_columns(
        score_rows(model, current_features).withColumn("model_name", F.lit(model_name))
    )


def build_target_list(scores: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each model's top customers in ``current_scores`` by revenue at risk, with their share of the total."""
    customer_risk = materialize(
        with_sql_columns(
            scores.filter("total_value_obs > 0"),
            {"value_at_risk": "score * double(total_value_obs)"},
        )
    )
    model_totals = customer_risk.groupBy("model_name").agg(
        F.sum("value_at_risk").alias("total_risk")
    )
    return (
        top_n_per_group(
            customer_risk,
            ["model_name"],
            [F.desc("value_at_risk"), F.asc("customer_id")],
            top_n,
            "rank_no",
        )
        .join(model_totals, "model_name")
        .selectExpr(
            "model_name",
            "rank_no",
            "customer_id",
            "total_value_obs",
            "score",
            "value_at_risk",
            f"{ratio('value_at_risk', 'total_risk')} AS share_of_risk",
        )
    )


def _select_score_columns(scores: DataFrame) -> DataFrame:
    return with_sql_columns(scores, {"total_value_obs": "observed_value"}).select(
        *CURRENT_SCORE_TYPES
    )
