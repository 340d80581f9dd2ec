"""Tests for preprocessing, training, experiments and explanations on synthetic features with a known signal."""

import itertools
import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from ebbline import NotEnoughDataError
from ebbline.models import classifiers, experiments
from ebbline.models.classifiers import score_rows
from ebbline.models.logistic import RidgeLogistic, get_intercept_and_weights
from ebbline.models.preparation import IndicatorEncoder, PopulationScaler, Preparation
from ebbline.models.segments import SEGMENT_FEATURES, customer_segments
from ebbline.models.selection import fit_candidates, rank_models, select_model
from ebbline.models.training_set import TrainingSet
from ebbline.plans.materialize import materialize
from tests import brute_force
from tests.building import planted_features, table
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def features(spark):
    return materialize(planted_features(spark).coalesce(2))


@pytest.fixture(scope="module")
def training(features):
    return TrainingSet.build(features)


def collect_features_and_labels(
    training: TrainingSet, split: str
) -> tuple[np.ndarray, np.ndarray]:
    rows = training.split(split).orderBy("window_id", "customer_id").collect()
    return np.array([row.features.toArray() for row in rows]), np.array(
        [row.churn for row in rows]
    )


def compute_reference_metrics(
    training: TrainingSet, split: str, feature_mask=slice(None)
) -> list[float]:
    """Return the log loss and ROC AUC of the exact logistic regression solution on a held-out split."""
    (x_train, y_train), (x_eval, y_eval) = collect_features_and_labels(
        training, "train"
    ), collect_features_and_labels(training, split)
    scores = brute_force.logistic_scores(
        brute_force.fit_logistic_newton(x_train[:, feature_mask], y_train),
        x_eval[:, feature_mask],
    )
    return [
        brute_force.log_losses(scores, y_eval).mean(),
        brute_force.pairwise_auc(scores, y_eval),
    ]


def test_encoder_sorts_categories_numerically_and_ignores_unseen_values(spark):
    encoder = IndicatorEncoder("month").fit(
        table(spark, [(12,), (1,), (3.5,), (1,), (None,)], "month double")
    )
    encoded_df = encoder.transform(table(spark, [(12,), (7,), (None,)], "month double"))
    assert encoded_df.columns == ["month_1", "month_3_5", "month_12"]
    assert encoded_df.collect() == [(0, 0, 1), (0, 0, 0), (0, 0, 0)]


def test_scaler_uses_population_stddev_and_imputes_nulls(spark):
    schema = "varied double, constant double, absent double"
    train_df = table(spark, [(1, 0.1, None), (3, 0.1, None), (None, 0.1, None)], schema)
    scaled_df = (
        PopulationScaler(train_df.columns)
        .fit(train_df)
        .transform(table(spark, [(5, 0.1, 9), (None, 2.1, 9)], schema))
    )
    assert [list(row.features) for row in scaled_df.collect()] == [[3, 0, 0], [0, 2, 0]]


def test_reloaded_preparation_produces_same_vectors(features, tmp_path):
    fitted = Preparation.fit(
        features.withColumn("customer_longevity", F.lit(None).cast("double"))
    )
    locations = str(tmp_path / "encoder"), str(tmp_path / "scaler")
    fitted.save(*locations)
    assert (
        Preparation.load(*locations).transform(features).collect()
        == fitted.transform(features).collect()
    )


def test_held_out_rows_do_not_leak_into_preparation(features, training):
    overrides = {
        name: F.expr(f"if(window_id > 3, 99, {name})")
        for name in ("value_buys", "month_frecuency")
    }
    inputs, _ = collect_features_and_labels(
        TrainingSet.build(features.withColumns(overrides)), "train"
    )
    np.testing.assert_allclose(
        inputs, collect_features_and_labels(training, "train")[0], atol=1e-12
    )
    assert training.preparation.inputs[-3:] == [
        "month_frecuency_1",
        "month_frecuency_3_5",
        "month_frecuency_12",
    ]


def test_empty_split_or_single_class_raises_not_enough_data(features):
    with pytest.raises(NotEnoughDataError, match="target window 2: train"):
        TrainingSet.build(features, target_window=2)
    with pytest.raises(NotEnoughDataError, match="target window 5: validation"):
        TrainingSet.build(features.where("window_id != 4"))
    with pytest.raises(NotEnoughDataError, match="same label"):
        fit_candidates(TrainingSet.build(features.where("churn = 1 OR window_id > 3")))


def test_logistic_model_converges_to_reference_solution(training):
    inputs, labels = collect_features_and_labels(training, "train")
    expected_weights = brute_force.fit_logistic_newton(inputs, labels)
    rows = sorted(experiments.logistic_coefficients(training).collect())
    weights = np.array([row.weight for row in rows])
    np.testing.assert_allclose(weights, expected_weights, atol=1e-3)
    assert rows[0].objective == pytest.approx(
        brute_force.penalised_loss(weights, inputs, labels), rel=1e-12
    )
    assert rows[0].objective == pytest.approx(
        brute_force.penalised_loss(expected_weights, inputs, labels), rel=1e-7
    )
    assert [row.feature for row in rows if row.weight == 0] == ["invoices_return"]


@pytest.mark.parametrize(
    "shape", ["near copies", "separable", "wider than long", "all constant"]
)
def test_logistic_model_matches_reference_on_degenerate_inputs(spark, shape):
    rng = np.random.default_rng(7)
    signal, noise = rng.normal(size=(2, 200, 1))
    labels = (signal + noise > 0.5).ravel().astype(int)
    inputs = {
        "near copies": np.hstack(
            [signal, signal, -signal + 1e-4 * noise, signal + 1e-8 * noise[::-1]]
        ),
        "separable": np.hstack([signal, noise]),
        "wider than long": rng.normal(size=(8, 30)),
        "all constant": np.zeros((200, 3)),
    }[shape]
    labels = labels[: len(inputs)]
    train_df = table(
        spark,
        zip(inputs.tolist(), labels.tolist()),
        "features array<double>, churn int",
    )

    model = RidgeLogistic().fit(
        train_df.withColumn("features", array_to_vector("features"))
    )

    intercept, weights = get_intercept_and_weights(model, inputs.shape[1])
    np.testing.assert_allclose(
        [intercept, *weights],
        brute_force.fit_logistic_newton(inputs, labels),
        atol=1e-3,
    )


def test_all_classifiers_learn_synthetic_signal(training):
    candidates = {
        "logistic": RidgeLogistic(),
        "random_forest": classifiers.random_forest(trees=30),
        "boosted_deep": classifiers.boosted_deep(trees=8),
        "boosted_light": classifiers.boosted_light(trees=8),
    }
    models = fit_candidates(training, candidates)
    ranking = rank_models(models, training.split("test")).orderBy("rank_no").collect()
    assert [row.roc_auc for row in ranking] == sorted(
        (row.roc_auc for row in ranking), reverse=True
    )
    assert len(ranking) == 4 and ranking[-1].roc_auc > 0.8
    for row in ranking:
        scored_df = score_rows(models[row.model_name], training.split("test")).select(
            "score", "churn", "prediction"
        )
        scores, labels, predictions = np.array(scored_df.collect()).T
        assert ((scores >= 0) & (scores <= 1) & (predictions == (scores > 0.5))).all()
        assert row.roc_auc == pytest.approx(brute_force.pairwise_auc(scores, labels))
        assert row.accuracy == pytest.approx((predictions == labels).mean())


def test_model_selection_breaks_ties_by_candidate_order(training):
    feature_names = training.preparation.inputs
    recency_idx = feature_names.index("recency_days")
    candidates = {
        "blind": RidgeLogistic(ignored=[recency_idx]),
        "z first": RidgeLogistic(),
        "a second": RidgeLogistic(),
    }
    selection = select_model(training, candidates)
    assert selection.best_name == "z first"
    assert (
        get_intercept_and_weights(selection.best_model, len(feature_names))[1][
            recency_idx
        ]
        > 1
    )


def test_tuning_returns_best_model_and_hyperparameters(training):
    selection = experiments.tune_boosted_trees(
        training, depths=(3, 1), learning_rates=(0.1, 0.3), trees=3
    )
    ranking = selection.ranking.orderBy("list_position").collect()
    assert [(row.max_depth, row.learning_rate) for row in ranking] == [
        (1, 0.1),
        (1, 0.3),
        (3, 0.1),
        (3, 0.3),
    ]
    best = max(ranking, key=lambda row: row.roc_auc)
    assert selection.best_model.getMaxDepth() == best.max_depth
    assert selection.best_model.getStepSize() == best.learning_rate


def test_backtest_matches_reference_metrics(features):
    rows = sorted(experiments.walk_forward_backtest(features).collect())
    assert [row[:3] for row in rows] == [(3, 250, 250), (4, 500, 250), (5, 750, 250)]
    for row in rows:
        expected = compute_reference_metrics(
            TrainingSet.build(features, row.target_window), "test"
        )
        assert [row.test_log_loss, row.test_auc] == pytest.approx(expected, abs=1e-3)


def test_ablation_matches_reference_metrics(training):
    rows = {
        row.dropped_group: row
        for row in experiments.feature_group_ablation(training).collect()
    }
    input_counts = {group: row.inputs_used for group, row in rows.items()}
    assert input_counts == {
        "none": 21,
        "longevity": 20,
        "timing": 18,
        "returns": 14,
        "month": 18,
    }
    for group, dropped in experiments.feature_groups(training.preparation).items():
        expected = compute_reference_metrics(
            training,
            "validation",
            [name not in dropped for name in training.preparation.inputs],
        )
        assert [
            rows[group].validation_log_loss,
            rows[group].validation_auc,
        ] == pytest.approx(expected, abs=1e-3)


def test_segments_are_converged_kmeans_clusters_ordered_by_value(features):
    segments_pdf = customer_segments(features).toPandas()
    points = segments_pdf[list(SEGMENT_FEATURES)]
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(segments_pdf.segment).mean()
    nearest_segment = (
        np.linalg.norm(
            points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        ).argmin(axis=1)
        + 1
    )
    assert len(segments_pdf) == 1250 and list(centroids.index) == [1, 2, 3, 4, 5]
    assert centroids.total_value_obs.is_monotonic_increasing
    assert (nearest_segment == segments_pdf.segment).mean() >= 0.99


@pytest.mark.parametrize("distinct_points", [1, 3, 5])
def test_low_cardinality_input_gets_one_segment_per_distinct_point(
    features, distinct_points
):
    value = F.expr(
        f"double(if(window_id = 1 AND int(customer_id) < {distinct_points}, int(customer_id), 0))"
    )
    skewed_df = features.withColumns(
        {
            "recency_days": F.lit(1.0),
            "invoices_buy": F.lit(2.0),
            "total_value_obs": value,
        }
    )
    segments_df = (
        customer_segments(skewed_df).select("total_value_obs", "segment").distinct()
    )
    assert_same_rows(
        segments_df, [(float(point), point + 1) for point in range(distinct_points)]
    )
