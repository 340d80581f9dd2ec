"""Candidate model training, ranking and selection."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.evaluation.comparison import rank_by_auc, summarize
from ebbline.models.boosting import binning_of, boost_in_blocks
from ebbline.models.classifiers import (
    BlockGBTClassifier,
    score_rows,
    default_candidates,
)
from ebbline.models.training_set import VALIDATION, TrainingSet
from ebbline.plans.concurrency import run_concurrently
from ebbline.plans.materialize import materialize
from ebbline.schemas import LABEL

# Limits the margins stored per block and the histograms returned per task.
MAX_MODELS_PER_PASS = 8


@dataclass(frozen=True)
class SelectionResult:
    """The best fitted model and the ranked validation metrics of all candidates."""

    best_name: str
    best_model: Model
    ranking: DataFrame


def fit_candidates(
    training_set: TrainingSet, candidates: Mapping[str, Estimator] | None = None
) -> dict[str, Model]:
    """Fit the named estimators concurrently on the training split, defaulting to the four standard candidates.

    Accepts any MLlib classifier or pipeline that reads ``features`` and ``churn`` and outputs ``probability``. On a
    large table, boosted models with the same binning share their passes over the data.
    """
    if candidates is None:
        candidates = default_candidates()
    if not candidates:
        raise ValueError("At least one candidate is needed")
    train_df = training_set.fitting_rows()
    row_count = training_set.train_size.rows

    def fit_batch(names: Sequence[str]) -> list[Model]:
        if len(names) == 1:
            return [candidates[names[0]].fit(train_df)]
        return boost_in_blocks(
            [candidates[name].settings_for(row_count) for name in names],
            train_df,
            row_count,
        )

    candidate_groups = defaultdict(list)
    for name, estimator in candidates.items():
        uses_blocks = isinstance(
            estimator, BlockGBTClassifier
        ) and estimator.uses_blocks(train_df, row_count)
        candidate_groups[binning_of(estimator) if uses_blocks else name].append(name)
    batches = [
        batch
        for names in candidate_groups.values()
        for batch in batched(names, MAX_MODELS_PER_PASS)
    ]
    fitted_batches = run_concurrently(
        train_df.sparkSession, [partial(fit_batch, batch) for batch in batches]
    )
    models = {
        name: model
        for batch, batch_models in zip(batches, fitted_batches)
        for name, model in zip(batch, batch_models)
    }
    return {name: models[name] for name in candidates}


def rank_models(models: Mapping[str, Model], df: DataFrame) -> DataFrame:
    """Return each model's metrics on the same labelled rows, with its ``list_position`` and ``rank_no`` by AUC."""
    if len(models) > 1:
        df = materialize(df)
    scored_dfs = [
        score_with_outcomes(model, df, model_name=name, list_position=position)
        for position, (name, model) in enumerate(models.items(), start=1)
    ]
    return rank_by_auc(
        summarize(
            reduce(DataFrame.unionByName, scored_dfs), ["model_name", "list_position"]
        )
    )


def select_model(
    training_set: TrainingSet, candidates: Mapping[str, Estimator] | None = None
) -> SelectionResult:
    """Select the candidate with the highest validation AUC, the first listed on a tie. The test split is not read."""
    models = fit_candidates(training_set, candidates)
    ranking = materialize(rank_models(models, training_set.split(VALIDATION)))
    best_name = ranking.filter("rank_no = 1").first().model_name
    return SelectionResult(best_name, models[best_name], ranking)


def score_with_outcomes(model: Model, df: DataFrame, **tags: object) -> DataFrame:
    """Return each row's ``score`` and true ``outcome``, with ``tags`` as literal columns identifying the model."""
    tag_columns = [F.lit(value).alias(name) for name, value in tags.items()]
    return score_rows(model, df).select(
        *tag_columns, "score", F.col(LABEL).alias("outcome")
    )
