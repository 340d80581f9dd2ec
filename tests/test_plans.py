"""Tests for physical plan properties that affect performance at scale."""

import re
from types import SimpleNamespace

import pytest

from ebbline.operators import feature_table
from ebbline.operators.cleaning import clean_lines
from ebbline.operators.features import churn_features
from ebbline.operators.rollup import daily_rollup
from ebbline.operators.windows import window_calendar
from ebbline.plans import ordered, sizing
from ebbline.plans.materialize import materialize, new_scratch_path, get_checkpoint_dir
from ebbline.plans.sizing import broadcast_if_small
from ebbline.sources.tables import read_table


def capture_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_rollup_prunes_columns_pushes_down_filters_and_avoids_set_aggregates(
    spark, data_root, capsys
):
    plan = capture_plan(
        daily_rollup(
            clean_lines(read_table(spark, data_root / "sf0.001", "invoice_lines"))
        ),
        capsys,
    )
    assert not re.search(r"ReadSchema:.*(unit_price|is_cancelled)", plan)
    assert re.search(r"PushedFilters:.*IsNotNull\(customer_id\)", plan)
    assert "ObjectHashAggregate" not in plan and "Expand" not in plan


def test_filter_on_cleaned_date_is_pushed_down(spark, data_root, capsys):
    lines = clean_lines(read_table(spark, data_root / "sf0.001", "invoice_lines"))
    plan = capture_plan(lines.filter("invoice_date >= DATE '2024-01-01'"), capsys)
    assert re.search(r"PushedFilters:.*GreaterThanOrEqual\(invoice_date", plan)


def capture_line_scans(
    spark, data_root, monkeypatch, capsys, build_features
) -> list[str]:
    """Return the pushed filters and read schema of each invoice line scan materialized by ``build_features``."""
    plans = []

    def capture_and_materialize(df):
        plans.append(capture_plan(df, capsys))
        return materialize(df)

    monkeypatch.setattr(feature_table, "materialize", capture_and_materialize)
    build_features(
        clean_lines(read_table(spark, data_root / "sf0.001", "invoice_lines"))
    )
    return re.findall(r"PushedFilters:.*\nReadSchema:.*", "".join(plans))


def test_period_and_features_scans_invoice_lines_twice(
    spark, data_root, monkeypatch, capsys
):
    monkeypatch.setattr(
        feature_table,
        "period_name",
        lambda df: df.inputFiles() and pytest.fail("a third scan"),
    )
    assert (
        len(
            capture_line_scans(
                spark, data_root, monkeypatch, capsys, feature_table.period_and_features
            )
        )
        == 2
    )


def test_last_window_rollup_pushes_down_date_range(
    spark, data_root, monkeypatch, capsys
):
    verbose_spark = spark.newSession()
    verbose_spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    scans = capture_line_scans(
        verbose_spark,
        data_root,
        monkeypatch,
        capsys,
        feature_table.last_window_features,
    )
    rollup_scans = [scan for scan in scans if "stock_code" in scan]
    assert len(rollup_scans) == 2
    assert all(
        "GreaterThanOrEqual(invoice_date" in scan and "LessThan(invoice_date" in scan
        for scan in rollup_scans
    )


def test_churn_features_shuffles_daily_rollup_once(spark, data_root, capsys):
    daily_df = materialize(
        daily_rollup(
            clean_lines(read_table(spark, data_root / "sf0.001", "invoice_lines"))
        )
    )
    plan = capture_plan(churn_features(daily_df, window_calendar(daily_df)), capsys)
    assert plan.count("hashpartitioning(") == 1
    assert "SortMergeJoin" not in plan


def test_range_buckets_are_balanced_for_skewed_values(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", 1_000)
    df = spark.range(20_000).selectExpr(
        "if(id % 3 = 0, id / 7, 0.5 + id * 1e-12) AS value"
    )
    bucket_sizes = (
        ordered.with_range_bucket(
            df, "value", ordered.estimate_bucket_bounds(df, "value")
        )
        .groupBy(ordered.BUCKET_COLUMN)
        .count()
    )
    assert max(row["count"] for row in bucket_sizes.collect()) < 2_000


def test_only_small_tables_are_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 1_000)
    for num_rows, text_length, is_broadcast in (
        (10, 1, True),
        (100, 1, False),
        (1, 1_000, False),
    ):
        broadcast_if_small(
            spark.range(num_rows).selectExpr(f"repeat('x', {text_length}) AS text")
        ).explain("extended")
        assert ("broadcast" in capsys.readouterr().out) == is_broadcast


def test_scratch_paths_are_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or get_checkpoint_dir(
        spark
    )
    assert new_scratch_path(spark, "trial").startswith(
        f"{checkpoint_dir.rstrip('/')}/trial-"
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
