"""Model experiments: coefficient analysis, backtesting, feature ablation and hyperparameter tuning."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import product

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.errors import NotEnoughDataError
from ebbline.evaluation.comparison import summarize
from ebbline.functions.sql import name_at
from ebbline.models.classifiers import boosted_deep
from ebbline.models.logistic import RidgeLogistic, get_intercept_and_weights
from ebbline.models.preparation import Preparation
from ebbline.models.selection import (
    SelectionResult,
    fit_candidates,
    score_with_outcomes,
    rank_models,
    select_model,
)
from ebbline.models.training_set import TEST, VALIDATION, TrainingSet, window_sizes
from ebbline.plans.concurrency import run_concurrently
from ebbline.schemas import LABEL, NUMERIC_FEATURES


def logistic_coefficients(training_set: TrainingSet) -> DataFrame:
    """Fit the logistic model and return its intercept, weights and regularized training loss."""
    train_df = training_set.fitting_rows()
    model = RidgeLogistic().fit(train_df)
    intercept, weights = get_intercept_and_weights(
        model, len(training_set.preparation.inputs)
    )

    # Compute the loss from the log-odds of the incorrect class, in a form that avoids overflow.
    negative_margin = vector_to_array("rawPrediction")[1 - F.col(LABEL)]
    loss = F.greatest(negative_margin, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(negative_margin))
    )
    objective = model.transform(train_df).agg(
        (F.sum(loss) + float(weights @ weights) / 2).alias("objective")
    )
    coefficients = F.posexplode(F.lit([intercept, *weights.tolist()])).alias(
        "element_no", "weight"
    )
    return objective.select("objective", coefficients).select(
        "element_no",
        name_at(["intercept", *training_set.preparation.inputs], "element_no").alias(
            "feature"
        ),
        "weight",
        F.exp("weight").alias("odds_ratio"),
        "objective",
    )


def walk_forward_backtest(features: DataFrame) -> DataFrame:
    """Return the logistic model's test metrics for each target window, using no data from later windows.

    Target windows with an empty split or only one training class are skipped.
    """

    def backtest_window(target_window: int) -> DataFrame | None:
        try:
            training_set = TrainingSet.build(features, target_window)
            model = RidgeLogistic().fit(training_set.fitting_rows())
        except NotEnoughDataError:
            return None
        return score_with_outcomes(
            model,
            training_set.split(TEST),
            target_window=target_window,
            train_rows=training_set.train_size.rows,
        )

    tasks = [
        partial(backtest_window, target_window)
        for target_window in window_sizes(features)
    ]
    scored_dfs = [
        result
        for result in run_concurrently(features.sparkSession, tasks)
        if result is not None
    ]
    if not scored_dfs:
        raise NotEnoughDataError(
            "No window has enough history before it for a backtest"
        )
    return summarize(
        reduce(DataFrame.unionByName, scored_dfs), ["target_window", "train_rows"]
    ).selectExpr(
        "target_window",
        "bigint(train_rows) AS train_rows",
        "cases AS test_rows",
        "churners AS test_churners",
        "log_loss AS test_log_loss",
        "roc_auc AS test_auc",
    )


def feature_groups(preparation: Preparation) -> dict[str, list[str]]:
    """Return the default feature groups to drop in an ablation. 'none' is the full-model baseline."""
    return {
        "none": [],
        "longevity": ["customer_longevity"],
        "timing": ["customer_longevity", "recency_days", "avg_days_between_purchases"],
        "returns": [name for name in NUMERIC_FEATURES if "return" in name],
        "month": list(preparation.encoder.indicators),
    }


def feature_group_ablation(
    training_set: TrainingSet, groups: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Return the logistic model's validation metrics with each feature group dropped in turn."""
    feature_names = training_set.preparation.inputs
    candidates = {
        group: RidgeLogistic(
            ignored=[feature_names.index(name) for name in dropped_features]
        )
        for group, dropped_features in (
            groups or feature_groups(training_set.preparation)
        ).items()
    }
    inputs_used = _lookup_by_candidate(
        [
            len(feature_names) - len(candidate.ignored)
            for candidate in candidates.values()
        ]
    )
    ranking = rank_models(
        fit_candidates(training_set, candidates), training_set.split(VALIDATION)
    )
    return ranking.withColumn("inputs_used", inputs_used).selectExpr(
        "model_name AS dropped_group",
        "inputs_used",
        "cases AS validation_rows",
        "log_loss AS validation_log_loss",
        "roc_auc AS validation_auc",
    )


def tune_boosted_trees(
    training_set: TrainingSet,
    depths: Sequence[int] = (2, 4, 6),
    learning_rates: Sequence[float] = (0.1, 0.3),
    trees: int = 20,
) -> SelectionResult:
    """Grid-search depth and learning rate on the validation window. Ties go to the lower depth, then lower rate.

    Adds ``max_depth`` and ``learning_rate`` to the ranking. The best model retains its own hyperparameters.
    """
    grid = list(product(sorted(set(depths)), sorted(set(learning_rates))))
    candidates = {
        f"depth_{depth}_rate_{rate}": boosted_deep(trees, depth, rate)
        for depth, rate in grid
    }
    selection = select_model(training_set, candidates)
    hyperparameter_cols = {
        "max_depth": _lookup_by_candidate([depth for depth, _ in grid]),
        "learning_rate": _lookup_by_candidate([float(rate) for _, rate in grid]),
    }
    return replace(
        selection, ranking=selection.ranking.withColumns(hyperparameter_cols)
    )


def _lookup_by_candidate(values: list) -> Column:
    """Look up each row's value by ``list_position``. ``values`` must be in candidate order."""
    return F.element_at(F.lit(values), F.col("list_position"))
