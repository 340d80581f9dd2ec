"""Tests for model evaluation metrics."""

import json
import random
from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest

from ebbline.evaluation import decisions, ranking
from ebbline.evaluation.calibration import recalibration_report
from ebbline.evaluation.comparison import summarize
from ebbline.evaluation.documents import write_metrics_json
from ebbline.evaluation.score_log import BY_MODEL
from ebbline.functions.numeric import fraction_sort_key
from ebbline.jobs.metrics_history import read_metrics_history, record_metrics
from ebbline.queries import metrics
from tests.brute_force import fit_isotonic, pairwise_auc
from tests.building import SCORE_SCHEMA, table
from tests.comparing import assert_matches_sql, assert_same_rows

SCORES = [0.9, 0.8, 0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.05]
OUTCOMES = [1, 1, 0, 1, 1, 0, 0, 0, 1, 0, 0]


@pytest.fixture
def example(spark):
    return table(
        spark, [("m", 1, *case) for case in zip(SCORES, OUTCOMES)], SCORE_SCHEMA
    )


@pytest.mark.usefixtures("either_plan")
def test_roc_auc_and_curve_match_known_values(example):
    assert_same_rows(ranking.roc_auc(example, BY_MODEL), [("m", 5, 6, 23.5 / 30)])
    points = ranking.roc_curve(example, BY_MODEL).select(
        "false_positives", "true_positives"
    )
    assert_same_rows(points, [(0, 0), (0, 1), (1, 2), (1, 4), (4, 4), (4, 5), (6, 5)])


def test_classification_report_matches_known_values(example):
    counts = decisions.confusion_counts(example, BY_MODEL)
    assert counts.first() == ("m", 5, 1, 2, 3)
    expected = [
        ("0", 0.714286, 0.833333, 0.769231, 6, 0.727273),
        ("1", 0.75, 0.6, 0.666667, 5, 0.727273),
        ("macro avg", 0.732143, 0.716667, 0.717949, 11, 0.727273),
        ("weighted avg", 0.730519, 0.727273, 0.722611, 11, 0.727273),
    ]
    assert_same_rows(
        decisions.classification_report(counts, BY_MODEL).drop("model_name"),
        expected,
        tolerance=1e-6,
    )


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize(
    "name", ["roc_auc", "roc_curve", "precision_recall_curve", "score_decile_lift"]
)
def test_range_bucketing_does_not_change_ranking_metrics(spark, data_root, name):
    assert_matches_sql(
        getattr(metrics, name)(spark, str(data_root / "sf0.001")),
        name,
        data_root / "sf0.001",
    )


def test_approx_auc_is_within_error_bound_for_tied_and_clustered_scores(spark):
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 2, 6_000)
    base_scores = (rng.random(6_000) + 0.4 * labels) / 1.4
    model_scores = {
        "spread": base_scores,
        "tied": base_scores.round(1),
        "crowded": 0.5 + base_scores * 1e-9,
        "constant": base_scores * 0,
    }
    rows = [
        (name, 1, *case)
        for name, scores in model_scores.items()
        for case in zip(scores.tolist(), labels.tolist())
    ]
    rows += [("tiny", 1, *case) for case in zip(SCORES, OUTCOMES)] + [
        ("one class", 1, 0.3, 1)
    ]

    estimates = ranking.approx_roc_auc(
        table(spark, rows, SCORE_SCHEMA).repartition(5), BY_MODEL
    )

    positives = int(labels.sum())
    expected = [
        (name, positives, 6_000 - positives, pairwise_auc(scores, labels))
        for name, scores in model_scores.items()
    ]
    assert_same_rows(
        estimates,
        [*expected, ("tiny", 5, 6, 23.5 / 30), ("one class", 1, 0, None)],
        tolerance=0.005,
    )


def test_fraction_sort_key_orders_beyond_double_precision(spark):
    big = 10**24
    fractions = [
        (1, 3),
        (big, 3 * big),
        (big + 1, 3 * big),
        (big, 3 * big + 1),
        (0, 5),
        (5, 5),
        (big - 1, big),
    ]
    keys = (
        spark.range(1)
        .selectExpr(
            *[fraction_sort_key(str(num), str(denom)) for num, denom in fractions]
        )
        .first()
    )
    values = [Fraction(*fraction) for fraction in fractions]
    assert [[a < b for b in keys] for a in keys] == [
        [a < b for b in values] for a in values
    ]


@pytest.mark.usefixtures("either_plan")
def test_recalibration_matches_reference_isotonic_regression(spark):
    rng = random.Random(6)
    rows = [
        ("single score", 1, 0.4, 1),
        ("single score", 1, 0.4, 0),
        ("single score", 3, 0.9, 1),
    ]
    for name, churn_probability in {
        "sound": lambda score: score**2,
        "backwards": lambda score: 1 - score,
    }.items():
        cases = [(rng.choice([1, 2]), rng.randint(5, 35) / 40) for _ in range(150)]
        cases += [(3, rng.randint(0, 80) / 80) for _ in range(80)]
        rows += [
            (name, window, score, int(rng.random() < churn_probability(score)))
            for window, score in cases
        ]

    expected = []
    for name in ("single score", "sound", "backwards"):
        train = np.array([row[2:] for row in rows if row[0] == name and row[1] < 3])
        scores, labels = np.array(
            [row[2:] for row in rows if row[0] == name and row[1] == 3]
        ).T
        calibrated = np.interp(scores, *fit_isotonic(*train.T))
        brier_scores = [
            float(np.mean((probabilities - labels) ** 2))
            for probabilities in (scores, calibrated)
        ]
        expected.append(
            (name, len(train), len(scores), *brier_scores, float(calibrated.mean()))
        )

    rows += [("untested", 1, 0.5, 1), ("untrained", 3, 0.5, 1), ("sound", None, 0.5, 1)]
    assert_same_rows(recalibration_report(table(spark, rows, SCORE_SCHEMA)), expected)


def test_metrics_json_overwrites_previous_output_and_preserves_null_auc(
    spark, example, tmp_path
):
    write_metrics_json(summarize(example), str(tmp_path))
    location = write_metrics_json(
        summarize(table(spark, [("calm", 1, 0.1, 0)], SCORE_SCHEMA)), str(tmp_path)
    )
    documents = [
        json.loads(text)
        for part in Path(location).glob("*.json")
        for text in part.read_text().splitlines()
    ]
    perfect_metrics = {"precision": 1, "recall": 1, "f1-score": 1, "support": 1}
    report = {
        "0": perfect_metrics,
        "macro avg": perfect_metrics,
        "weighted avg": perfect_metrics,
        "accuracy": 1,
    }
    assert documents == [
        {"model_name": "calm", "roc_auc": None, "classification_report": report}
    ]


def test_record_metrics_overwrites_only_matching_date_partition(
    spark, example, tmp_path
):
    def record_for_date(scores, run_date: str) -> None:
        record_metrics(
            scores.selectExpr("*", f"TIMESTAMP_NTZ '{run_date} 23:59:59' AS scored_at"),
            str(tmp_path),
        )

    record_for_date(example, "2024-01-01")
    first_partition_files = set((tmp_path / "run_date=2024-01-01").iterdir())
    record_for_date(example, "2024-01-02")
    record_for_date(example.filter("score = 0.9"), "2024-01-02")

    history = read_metrics_history(spark, str(tmp_path)).orderBy("run_date").collect()
    assert len(history) == 10
    assert [row.metric_value for row in history if row.metric == "accuracy"] == [
        8 / 11,
        1.0,
    ]
    assert set((tmp_path / "run_date=2024-01-01").iterdir()) == first_partition_files
