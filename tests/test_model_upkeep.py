"""Tests for the model lifecycle: reproducibility, promotion, training for current customers and score history."""

import pickle
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from ebbline.jobs.registry import ModelRegistry
from ebbline.jobs.score_history import backfill_scores, read_score_history
from ebbline.models import classifiers, segments, training_set
from ebbline.models.classifiers import score_rows
from ebbline.models.current import current_scores, fit_current_model
from ebbline.models.linear import LinearModel, Term
from ebbline.models.selection import fit_candidates, rank_models
from ebbline.models.training_set import TrainingSet
from ebbline.operators.cleaning import clean_lines
from ebbline.operators.feature_table import build_current_features
from ebbline.operators.rollup import daily_rollup
from ebbline.plans.materialize import materialize
from ebbline.queries import inputs
from tests.brute_force import pairwise_auc
from tests.building import day, make_line, make_lines_df, planted_features
from tests.comparing import assert_same_rows

TWO_CORE_SCRIPT = """
import pickle, sys

from ebbline import get_session
from tests.test_model_upkeep import tree_scores

with open(sys.argv[1], "wb") as file:
    pickle.dump(tree_scores(get_session("local[2]", {"spark.sql.shuffle.partitions": "3"})), file)
"""


@pytest.fixture(scope="module")
def features(spark):
    return materialize(planted_features(spark).coalesce(2))


def with_flipped_labels(features, window_id: int):
    return features.withColumn(
        "churn", F.expr(f"if(window_id = {window_id}, 1 - churn, churn)")
    )


def collect_scores(model, df) -> list[float]:
    return [
        row.score
        for row in score_rows(model, df).orderBy("window_id", "customer_id").collect()
    ]


def tree_scores(spark) -> dict[str, list[float]]:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(training_set, "MIN_ROWS_PER_TASK", 200)
        training = TrainingSet.build(planted_features(spark))
        candidates = {
            "forest": classifiers.random_forest(5),
            "boosted": classifiers.boosted_light(3),
        }
        models = fit_candidates(training, candidates)
    return {
        name: collect_scores(model, training.split("test"))
        for name, model in models.items()
    }


def test_tree_training_is_reproducible_across_core_counts(spark, tmp_path):
    command = [sys.executable, "-c", TWO_CORE_SCRIPT, str(tmp_path / "scores")]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=600)
    two_core_scores = pickle.loads((tmp_path / "scores").read_bytes())
    for name, scores in tree_scores(spark).items():
        np.testing.assert_allclose(scores, two_core_scores[name], atol=1e-9)


def test_default_candidates_meet_recency_baseline_within_tolerance(spark, data_root):
    training = inputs.load_training_set(spark, str(data_root / "sf0.1"))
    test_pdf = (
        training.features.split("test").select("recency_days", "churn").toPandas()
    )
    aucs = (
        rank_models(fit_candidates(training), training.split("test")).toPandas().roc_auc
    )
    assert len(test_pdf) >= 2_000 and len(aucs) == 4
    assert aucs.min() >= pairwise_auc(test_pdf.recency_days, test_pdf.churn) - 0.03


def test_min_leaf_size_uses_lower_of_fraction_and_row_thresholds(features):
    train_df = TrainingSet.build(features).fitting_rows()

    def count_nodes(min_fraction: float, min_rows: int) -> int:
        return (
            classifiers.boosted_deep(
                trees=1, leaf_share=min_fraction, leaf_rows=min_rows
            )
            .fit(train_df)
            .totalNumNodes
        )

    assert (
        count_nodes(0.4, 10_000)
        == 3
        < count_nodes(0.4, 30)
        == count_nodes(0.04, 10_000)
    )


def test_current_model_trains_on_latest_window_and_ignores_longevity(features):
    model = fit_current_model(features)
    scores = collect_scores(model, features)
    assert scores == collect_scores(
        model, features.withColumn("customer_longevity", F.lit(None).cast("double"))
    )
    assert not np.allclose(
        scores,
        collect_scores(fit_current_model(with_flipped_labels(features, 5)), features),
        atol=0.05,
    )


def test_empty_segments_are_repaired(features, monkeypatch):
    original_kmeans = segments.KMeans
    monkeypatch.setattr(
        segments, "KMeans", lambda **kwargs: original_kmeans(**kwargs).setK(2)
    )
    overrides = {
        "recency_days": F.lit(1.0),
        "invoices_buy": F.lit(1.0),
        "total_value_obs": F.expr("pow(3, window_id)"),
    }
    segments_df = (
        segments.customer_segments(features.withColumns(overrides))
        .select("window_id", "segment")
        .distinct()
    )
    assert_same_rows(segments_df, [(n, n) for n in range(1, 6)])


def test_challenger_is_promoted_only_if_it_beats_champion(spark, features, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    mislabelled_df = with_flipped_labels(features, 2).where("window_id <= 4")
    assert registry.catch_up(mislabelled_df.where("window_id < 4")) == [2, 3]
    assert registry.in_service() == 2
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("part-*")}
    assert [registry.catch_up(mislabelled_df), registry.catch_up(mislabelled_df)] == [
        [4],
        [],
    ]
    assert {path: path.stat().st_mtime_ns for path in mtimes} == mtimes

    first, second, third = registry.versions().orderBy("window_id").collect()
    assert first[:3] + first[4:] == (2, 250, 250, None, None, True)
    assert (second.train_rows, second.champion_window, second.promoted) == (
        500,
        2,
        False,
    )
    assert (third.champion_window, third.promoted) == (
        2,
        third.challenger_auc > third.champion_auc,
    )
    for window_id, auc in {2: third.champion_auc, 4: third.challenger_auc}.items():
        model = PipelineModel.load(registry.location(window_id))
        scored_pdf = score_rows(model, mislabelled_df.where("window_id = 4")).toPandas()
        assert auc == pytest.approx(pairwise_auc(scored_pdf.score, scored_pdf.churn))


def test_score_backfill_is_point_in_time_correct_at_month_ends(spark, tmp_path):
    sales = [
        make_line(1, "2011-01-01"),
        make_line(2, "2011-02-10", 2, 50),
        make_line(3, "2011-03-31"),
        make_line(2, "2011-05-05", 1, 10),
    ]
    lines = clean_lines(
        make_lines_df(
            spark, [*sales, make_line(1, "2011-06-30"), make_line(3, "2011-07-30")]
        )
    )
    models = [
        LinearModel(
            "m",
            (
                Term("recency_days", 30.0, 20.0, 0.7),
                Term("customer_longevity", 0.0, 1.0, 9.0),
            ),
        )
    ]
    location = str(tmp_path / "history")

    month_ends = backfill_scores(lines, models, location)
    history = materialize(read_score_history(spark, location))
    assert month_ends == [
        day(f"2011-{month_day}") for month_day in ("03-31", "04-30", "05-31", "06-30")
    ]
    march_df = history.where("as_of = '2011-03-31'")
    expected_df = current_scores(
        build_current_features(
            daily_rollup(lines.where("invoice_date <= '2011-03-31'"))
        ),
        models,
    )
    assert_same_rows(march_df.select(*expected_df.columns), expected_df)
    assert_same_rows(
        history.where("churn IS NOT NULL").select("customer_id", "churn"),
        [("1", 0), ("2", 1), ("3", 1)],
    )

    other_partition_files = {
        path for path in tmp_path.rglob("part-*") if "04-30" not in str(path)
    }
    assert backfill_scores(lines, models, location, [day("2011-04-30")]) == [
        day("2011-04-30")
    ]
    assert_same_rows(read_score_history(spark, location), history)
    assert other_partition_files <= set(tmp_path.rglob("part-*"))
