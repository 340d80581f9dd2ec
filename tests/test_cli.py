"""Tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from ebbline.cli import main
from ebbline.jobs.etl import FeatureDataset
from ebbline.models.preparation import IndicatorEncoderModel
from tests.building import (
    TERM_SCHEMA,
    make_feed_df,
    make_line,
    make_lines_df,
    planted_features,
    make_feed_line,
    table,
)

SALES = [
    make_line(1, "2011-01-01"),
    make_line(2, "2011-02-01", 3, 30),
    make_line(1, "2011-06-30"),
]


@pytest.fixture
def stored_sales(spark, tmp_path) -> str:
    return store(make_lines_df(spark, SALES), tmp_path / "sales")


@pytest.fixture
def stored_feed(spark, tmp_path) -> str:
    return store(
        make_feed_df(
            spark, [make_feed_line(1, "2011-10-01", make_line(2, "2011-09-30"))]
        ),
        tmp_path / "feed",
    )


def store(df, path: Path) -> str:
    df.write.parquet(str(path))
    return str(path)


def run_command(capsys, *args) -> dict:
    assert main([str(arg) for arg in args]) == 0
    return json.loads(capsys.readouterr().out)


def test_etl_command_with_encode_saves_reusable_encoder(
    spark, stored_sales, tmp_path, capsys
):
    report = run_command(capsys, "etl", stored_sales, tmp_path, "--encode")
    columns = spark.read.parquet(report["dataset"]).columns
    assert (
        columns[-3:] == ["churn", "month_frecuency_1", "month_frecuency_2"]
        and "customer_id" not in columns
    )
    assert report["encoder"] == str(tmp_path / "encoder_data_201101_201106")
    months_df = table(spark, [(2,), (9,)], "month_frecuency double")
    assert IndicatorEncoderModel.load(report["encoder"]).transform(
        months_df
    ).collect() == [(0, 1), (0, 0)]


def test_training_set_command_excludes_windows_after_target(spark, tmp_path, capsys):
    dataset = FeatureDataset(str(tmp_path), "201101_201206")
    planted_features(spark, rows_per_window=5).write.parquet(dataset.path)
    run_command(capsys, "training-set", dataset.path)
    paths = run_command(capsys, "training-set", dataset.path, "--target-window", 4)
    for split, window_ids in {
        "train": [1] * 5 + [2] * 5,
        "validation": [3] * 5,
        "test": [4] * 5,
    }.items():
        assert (
            sorted(row.window_id for row in spark.read.parquet(paths[split]).collect())
            == window_ids
        )
    assert all(
        dataset.period in path and Path(path).exists() for path in paths.values()
    )


def test_check_command_reports_violations_without_failing(spark, tmp_path, capsys):
    make_lines_df(spark, [*SALES, make_line(None, "2011-01-01")]).write.parquet(
        str(tmp_path / "in")
    )
    assert run_command(capsys, "check", tmp_path / "in", tmp_path / "out")[
        "failed"
    ] == {"raw.customer_present": 1}


def test_invalid_config_fails_with_error_message(stored_sales, tmp_path, capsys):
    assert main(["etl", stored_sales, str(tmp_path), "--obs-months", "0"]) == 1
    assert "must be positive" in capsys.readouterr().err


def test_load_history_then_refresh(spark, stored_sales, stored_feed, tmp_path, capsys):
    published = run_command(
        capsys, "load-history", stored_sales, tmp_path / "store", tmp_path
    )
    refreshed = run_command(
        capsys, "refresh", stored_feed, tmp_path / "store", published["dataset"]
    )
    assert refreshed["dataset"] == str(tmp_path / "data_201101_201109.parquet")
    assert spark.read.parquet(refreshed["dataset"]).count() == 3


def test_score_command_scores_latest_period(spark, stored_sales, tmp_path, capsys):
    terms_path = store(
        table(spark, [("flat", "intercept", 0.0, 1.0, 0.0)], TERM_SCHEMA),
        tmp_path / "terms",
    )
    report = run_command(capsys, "score", stored_sales, tmp_path, "--terms", terms_path)
    assert spark.read.parquet(report["scores"]).select(
        "customer_id", "score"
    ).collect() == [("1", 0.5)]


def test_stream_command_processes_available_data_and_stops(
    spark, stored_feed, tmp_path, capsys
):
    report = run_command(
        capsys, "stream", stored_feed, tmp_path / "job", "--job", "clean-lines"
    )
    assert spark.read.parquet(f"{report['folder']}/lines").select(
        "line_id", "customer_id"
    ).collect() == [(1, "2")]
