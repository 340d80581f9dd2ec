"""Tests that block-based boosting on binned features builds the same trees as ``GBTClassifier``, using synthetic data."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector

from ebbline.jobs.etl import FeatureDataset
from ebbline.jobs.train import train_on_dataset
from ebbline.models import classifiers, experiments
from ebbline.models.classifiers import score_rows
from ebbline.models.selection import fit_candidates, rank_models, select_model
from ebbline.models.training_set import TrainingSet
from ebbline.plans.materialize import materialize
from tests.building import planted_features
from tests.comparing import assert_same_rows

INPUT_COLUMNS = ["smooth", "often_zero", "flag", "few_values", "constant"]


@pytest.fixture(scope="module")
def training(spark):
    return TrainingSet.build(materialize(planted_features(spark).coalesce(2)))


def make_labelled_df(spark, num_rows: int):
    features_expr = "array(randn(1), if(rand(2) < 0.4, 0D, randn(30)), double(rand(40) < 0.3), floor(5 * rand(50)) - 2.5D, 0D)"
    df = spark.range(num_rows, numPartitions=3).selectExpr(
        "string(id) AS customer_id", f"{features_expr} AS x"
    )
    label_expr = "int(x[0] + x[1] * x[2] - 0.3 * x[3] > randn(60)) AS churn"
    return materialize(
        df.selectExpr("*", "1 AS window_id", label_expr).withColumn(
            "features", array_to_vector("x")
        )
    )


def forbid_row_based_fit(monkeypatch) -> None:
    monkeypatch.setattr(classifiers, "MIN_ROWS_FOR_BLOCKS", 1)
    monkeypatch.setattr(
        GBTClassifier, "_fit", lambda *_: pytest.fail("fitted row by row")
    )


def scores(model, df) -> list[float]:
    return [row.score for row in score_rows(model, df).select("score").collect()]


@pytest.mark.parametrize(
    "kind, count",
    [("boosted_deep", 30_000), ("boosted_deep", 900), ("boosted_light", 3_000)],
)
def test_block_fit_matches_row_based_fit(spark, monkeypatch, kind, count):
    df = make_labelled_df(spark, count)
    estimator = getattr(classifiers, kind)(trees=3).setCheckpointInterval(2)
    expected = estimator.fit(df)
    forbid_row_based_fit(monkeypatch)

    actual = estimator.fit(df)

    np.testing.assert_allclose(scores(actual, df), scores(expected, df), atol=1e-12)
    assert (actual.totalNumNodes, actual.treeWeights) == (
        expected.totalNumNodes,
        expected.treeWeights,
    )
    assert (actual.getMaxDepth(), actual.getStepSize()) == (
        estimator.getMaxDepth(),
        estimator.getStepSize(),
    )


def test_block_fit_matches_row_based_fit_for_large_trees(spark, monkeypatch):
    df = make_labelled_df(spark, 9_000)
    estimator = classifiers.boosted_light(trees=2).setMaxDepth(9)
    expected = estimator.fit(df)
    forbid_row_based_fit(monkeypatch)

    actual = estimator.fit(df)

    assert actual.trees[1].numNodes > 256
    np.testing.assert_allclose(scores(actual, df), scores(expected, df), atol=1e-12)


def test_subsampling_falls_back_to_row_based_fit(spark, monkeypatch):
    forbid_row_based_fit(monkeypatch)
    with pytest.raises(pytest.fail.Exception, match="row by row"):
        classifiers.boosted_light(trees=1).setSubsamplingRate(0.5).fit(
            make_labelled_df(spark, 100)
        )


def test_block_fit_supports_concurrent_candidates(training, monkeypatch):
    forbid_row_based_fit(monkeypatch)
    candidates = {
        "stump": classifiers.boosted_deep(1, 1),
        "light": classifiers.boosted_light(2),
    }
    selection = select_model(training, candidates)
    train_df = training.fitting_rows()
    assert selection.best_name == "light"
    assert scores(selection.best_model, train_df) == scores(
        candidates["light"].fit(train_df), train_df
    )


def test_random_forest_is_unchanged_without_node_id_checkpointing(spark):
    df = make_labelled_df(spark, 2_000)
    forest = classifiers.random_forest(trees=2)
    model = forest.fit(df)
    assert model.getCheckpointInterval() == -1
    assert scores(model, df) == scores(forest.setCheckpointInterval(10).fit(df), df)


def test_block_fit_preserves_model_ranking(training, monkeypatch):
    candidates = {
        "stump": classifiers.boosted_deep(1, 1),
        "deeper": classifiers.boosted_deep(2, 2),
    }
    expected = rank_models(fit_candidates(training, candidates), training.split("test"))
    forbid_row_based_fit(monkeypatch)
    assert_same_rows(
        rank_models(fit_candidates(training, candidates), training.split("test")),
        expected,
    )


def test_best_block_fit_model_scores_identically_after_saving(
    spark, training, tmp_path, monkeypatch
):
    dataset = FeatureDataset(str(tmp_path), "201101_201212")
    planted_features(spark).write.parquet(dataset.path)
    forbid_row_based_fit(monkeypatch)
    run = train_on_dataset(spark, dataset, {"boosted": classifiers.boosted_deep(2, 2)})
    expected_df = score_rows(run.selection.best_model, training.split("test"))
    assert_same_rows(
        run.evaluation.scores.select("customer_id", "score"),
        expected_df.select("customer_id", "score"),
    )


def test_tuning_with_block_fit_preserves_best_model_hyperparameters(
    training, monkeypatch
):
    forbid_row_based_fit(monkeypatch)
    selection = experiments.tune_boosted_trees(
        training, depths=(1, 3), learning_rates=(0.3,), trees=2
    )
    assert (selection.best_model.getMaxDepth(), selection.best_model.getStepSize()) == (
        3,
        0.3,
    )
