"""Tests for batch job outputs and rerun behaviour."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.util import DefaultParamsWriter
from pyspark.sql import functions as F

from ebbline import ChurnConfig, SchemaError
from ebbline.cli import main
from ebbline.jobs import etl
from ebbline.jobs.etl import FeatureDataset, run_csv_etl, run_etl, run_table_etl
from ebbline.jobs.train import run_training
from ebbline.models import classifiers
from ebbline.models.preparation import Preparation
from ebbline.models.training_set import TrainingSet
from ebbline.queries import datasets
from ebbline.schemas import EXPORT_HEADERS, FEATURE_COLUMNS
from ebbline.sources.storage import (
    ObjectStoreConfig,
    read_checkpoint,
    build_s3_settings,
    write_checkpoint,
)
from tests.building import CSV_HEADER, make_line, make_lines_df, planted_features
from tests.comparing import assert_same_rows

SALES = [
    make_line(1, "2011-01-01"),
    make_line(2, "2011-02-01", 3, 30),
    make_line(1, "2011-06-30"),
]


@pytest.fixture
def stored_sales(spark, tmp_path) -> str:
    make_lines_df(spark, SALES).withColumnsRenamed(EXPORT_HEADERS).write.parquet(
        str(tmp_path / "sales")
    )
    return str(tmp_path / "sales")


def test_etl_names_dataset_by_period_and_overwrites_partial_output(
    spark, stored_sales, tmp_path
):
    target = tmp_path / "out" / "data_201101_201106.parquet"
    target.mkdir(parents=True)
    (target / "part-00000.parquet").write_text(
        "a half-written file, made up for the test"
    )

    dataset = run_etl(
        spark, Path(stored_sales).as_uri(), f"{target.parent.as_uri()}///"
    )

    assert dataset.path == target.as_uri()
    assert FeatureDataset.at(dataset.path).period == "201101_201106"
    assert tuple(dataset.read(spark).columns) == FEATURE_COLUMNS
    assert_same_rows(
        dataset.read(spark).select("customer_id", "churn"), [("1", 0), ("2", 1)]
    )


def test_task_failure_preserves_existing_dataset(
    spark, stored_sales, tmp_path, monkeypatch
):
    dataset = run_etl(spark, stored_sales, str(tmp_path / "out"))
    original_rows = dataset.read(spark).collect()
    failing_df = spark.range(2).select(
        F.when(F.col("id") == 1, F.raise_error("failed on purpose")).otherwise(1)
    )
    monkeypatch.setattr(
        etl, "period_and_features", lambda *_: (dataset.period, failing_df)
    )
    with pytest.raises(PySparkException, match="failed on purpose"):
        run_etl(spark, stored_sales, str(tmp_path / "out"))
    assert original_rows and dataset.read(spark).collect() == original_rows


def test_saved_preparation_survives_failed_save_and_is_backed_up_on_overwrite(
    spark, tmp_path, monkeypatch
):
    features = planted_features(spark, rows_per_window=4)
    locations = (str(tmp_path / "enc"), str(tmp_path / "scale"))
    old = Preparation.fit(features)
    new = Preparation.fit(features.withColumn("recency_days", F.lit(-1.0)))
    old.save(*locations)
    old_files = {path: path.read_bytes() for path in tmp_path.glob("*/metadata/part-*")}

    def fail_save(*_):
        raise OSError("failed on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="failed on purpose"
    ):
        patch.setattr(DefaultParamsWriter, "saveImpl", fail_save)
        new.save(*locations)
    assert (
        len(old_files) == 2
        and {path: path.read_bytes() for path in old_files} == old_files
    )

    new.save(*locations)
    assert (
        Preparation.load(*locations).transform(features).collect()
        == new.transform(features).collect()
    )
    assert {
        path.read_bytes() for path in tmp_path.glob("_replaced/*/metadata/part-*")
    } == set(old_files.values())


def test_checkpoint_recovers_from_interrupted_write(spark, tmp_path):
    write_checkpoint(spark, str(tmp_path / "clock.json"), {"day": 3})
    # Truncate the file to simulate an interrupted write.
    (tmp_path / "clock.json").write_text("")
    assert read_checkpoint(spark, str(tmp_path / "clock.json")) == {"day": 3}


def test_etl_writes_empty_table_without_complete_window(spark, stored_sales, tmp_path):
    output_df = run_etl(
        spark, stored_sales, str(tmp_path), ChurnConfig(label_months=4)
    ).read(spark)
    assert tuple(output_df.columns) == FEATURE_COLUMNS and output_df.isEmpty()


def test_table_etl_rejects_missing_columns(spark, tmp_path):
    with pytest.raises(SchemaError, match="total_price"):
        run_table_etl(make_lines_df(spark, SALES).drop("total_price"), str(tmp_path))


def test_csv_etl_is_idempotent(spark, tmp_path):
    records = [
        f"1,A,MUG,1,{invoice_date},1,7,UK,False,5"
        for invoice_date in ("2011-01-01", "2011-06-30", "never")
    ]
    (tmp_path / "shop.csv").write_text("\n".join([CSV_HEADER, *records]))
    for _ in range(2):
        dataset = run_csv_etl(spark, str(tmp_path / "shop.csv"), str(tmp_path / "out"))
    assert dataset.read(spark).count() == 1
    (rejected,) = spark.read.parquet(
        str(tmp_path / "out" / "quarantine.parquet")
    ).collect()
    assert rejected.file_name.endswith("shop.csv") and rejected[1:] == (
        4,
        records[2],
        "bad_value",
    )


def test_sampled_etl_uses_ten_lines_per_month(spark, data_root):
    rows = (
        datasets.sampled_etl_trial(spark, str(data_root / "sf0.001"))
        .groupBy("window_id")
        .count()
        .collect()
    )
    assert rows and all(row["count"] <= 40 for row in rows)


def test_saved_model_scores_match_in_memory_model(spark, data_root, tmp_path, capsys):
    candidates = {
        "forest": classifiers.random_forest(trees=5),
        "boosted": classifiers.boosted_light(trees=2),
    }
    run = run_training(
        spark,
        str(data_root / "sf0.01" / "invoice_lines.parquet"),
        str(tmp_path),
        candidates=candidates,
    )

    expected_df = classifiers.score_rows(
        run.selection.best_model,
        TrainingSet.build(run.dataset.read(spark)).split("test"),
    )
    assert_same_rows(
        run.evaluation.scores.select("customer_id", "score"),
        expected_df.select("customer_id", "score"),
    )
    assert (
        sum(
            row.cases
            for row in spark.read.parquet(run.evaluation.confusion_matrix).collect()
        )
        == expected_df.count()
    )
    assert (
        spark.read.parquet(run.evaluation.roc_curve)
        .filter("fpr = 1 AND tpr = 1")
        .count()
        == 1
    )
    metrics = spark.read.json(run.evaluation.metrics).first()
    assert metrics.classification_report.accuracy > 0.5
    status = json.loads(
        Path(run.dataset.artifact("evaluation"), "run.json").read_text()
    )
    assert status["complete"] and status["model_name"] == metrics.model_name

    assert (
        main(
            [
                "evaluate",
                run.dataset.path,
                str(tmp_path / "again"),
                "--model",
                run.model_location,
            ]
        )
        == 0
    )
    assert list(json.loads(capsys.readouterr().out)["roc_auc"].values()) == [
        metrics.roc_auc
    ]


def test_s3_settings_omit_unset_options():
    # The endpoint is a dummy value.
    assert build_s3_settings(endpoint="https://storage.example") == {
        "spark.hadoop.fs.s3a.endpoint": "https://storage.example",
        "spark.hadoop.fs.s3a.path.style.access": "true",
    }


def test_object_store_config_is_scoped_per_bucket(spark):
    # The endpoints and credentials are dummy values.
    source = ObjectStoreConfig("https://in.example", "reader", "not-a-secret")
    target = ObjectStoreConfig(access_key="writer")
    assert target.settings("s3a://reports/churn") == {
        "fs.s3a.bucket.reports.access.key": "writer"
    }
    assert "not-a-secret" not in repr(source)
    source.attach(spark, "s3a://tills/exports")
    target.attach(spark, "s3a://reports/churn")
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    assert [
        hadoop_conf.get(f"fs.s3a.bucket.{name}.endpoint")
        for name in ("tills", "reports")
    ] == [source.endpoint, None]
    with pytest.raises(ValueError, match="s3a://"):
        source.settings("/local/folder")
