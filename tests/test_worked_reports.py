"""Tests for reports against hand-computed results, including ties and an empty window.

The dataset has four windows, one per quarter of 2011, with no purchases in the third:

    window 1: customer 1 (100, retained), 2 (50, churned at exactly 20% of prior spend), 3 (40, churned)
    window 2: customer 1 (30, churned), 2 (10, churned)
    window 4: customer 3 (5, retained), 4 (20, churned)
"""

import math

import pyarrow.parquet as pq
import pytest

from ebbline.analysis import profiles
from ebbline.queries import metrics, reports, scoring
from ebbline.schemas import FEATURES, FEED_TYPES, LINE_TYPES, SCORE_LOG_TYPES, to_ddl
from tests.building import (
    TERM_SCHEMA,
    make_arrow_table,
    day,
    make_line,
    make_feed_line,
    table,
)
from tests.comparing import assert_same_rows

SALES = [
    make_line(1, "2011-01-01", value=50, country="UK"),
    make_line(1, "2011-01-01", value=50, country="FR"),
    make_line(2, "2011-01-01", value=50),
    make_line(3, "2011-03-01", value=40),
    make_line(1, "2011-04-01", value=30),
    make_line(2, "2011-04-01", value=10),
    make_line(3, "2011-12-31", value=5),
    make_line(4, "2011-12-31", value=20),
    make_line(3, "2012-03-31", value=8),
    make_line(10, "2012-03-31", value=8),
    make_line(5, "2012-03-21", value=4),
]
LATE_LINES = [
    make_line(2, "2011-05-01", value="0.01"),
    make_line(3, "2011-03-01", -1, -40),
    make_line(6, "2011-08-01"),
    make_line(1, "2011-06-01"),
    make_line(5, "2012-06-30"),
]
MODEL_TERMS = [
    ("m", "intercept", 0.0, 1.0, -2.0),
    ("m", "recency_days", 0.0, 10.0, math.log(3)),
    ("m", "total_products", 0.0, 1.0, 1.0),
    ("m", "invoices_buy", 0.0, 1.0, 1.0),
]
SCORES = [(0.9, 1), (0.6, 1), (0.6, 0), (0.3, 0), (0.1, 0), (0.7, None)]


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("worked")
    tables = {
        "invoice_lines": (SALES, to_ddl(LINE_TYPES)),
        "invoice_feed": (
            [
                make_feed_line(line_id, "2012-07-01", sale)
                for line_id, sale in enumerate(LATE_LINES)
            ]
            * 2,
            to_ddl(FEED_TYPES),
        ),
        "model_terms": (MODEL_TERMS, TERM_SCHEMA),
        "score_log": (
            [(1, 1, "m", None, *case) for case in SCORES],
            to_ddl(SCORE_LOG_TYPES),
        ),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(make_arrow_table(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def features(spark):
    cases = [
        (1, 0.0, 1.0, 0),
        (1, 4.0, None, 1),
        (2, 2.0, 3.0, 1),
        (2, 2.0, 3.0, 0),
        (4, 2.0, None, 1),
    ]
    columns = ("window_id", "recency_days", "value_buys", "churn")
    rows = [dict.fromkeys(FEATURES, 7.0) | dict(zip(columns, case)) for case in cases]
    return table(
        spark,
        rows,
        to_ddl(
            {"window_id": "int", **dict.fromkeys(FEATURES, "double"), "churn": "int"}
        ),
    )


def test_churn_by_country_breaks_spend_ties_alphabetically(spark, shop):
    expected = [
        (1, "FR", 1, 0, 0.0, 100, 0),
        (1, "UK", 2, 2, 1.0, 90, 90),
        (2, "UK", 2, 2, 1.0, 40, 40),
        (4, "UK", 2, 1, 0.5, 25, 20),
    ]
    assert sorted(reports.churn_by_country(spark, shop).collect()) == expected


def test_churn_transitions_include_empty_window(spark, shop):
    expected = [
        (2, "retained", "churned", 1, 1.0),
        (2, "churned", "churned", 1, 0.5),
        (2, "churned", "inactive", 1, 0.5),
        (3, "churned", "inactive", 2, 1.0),
        (3, "inactive", "inactive", 1, 1.0),
        (4, "inactive", "inactive", 2, 2 / 3),
        (4, "inactive", "retained", 1, 1 / 3),
        (4, "new", "churned", 1, 1.0),
    ]
    assert_same_rows(reports.churn_transitions(spark, shop), expected)


def test_cohort_retention_includes_windows_without_active_customers(spark, shop):
    expected = [
        (1, 1, 3, 3, 2, 1.0, 190),
        (1, 2, 3, 2, 2, 2 / 3, 40),
        (1, 3, 3, 0, 0, 0.0, 0),
        (1, 4, 3, 1, 0, 1 / 3, 5),
        (4, 4, 1, 1, 1, 1.0, 20),
    ]
    assert sorted(reports.cohort_retention(spark, shop).collect()) == expected


def test_sweep_covers_non_default_window_lengths(spark, shop):
    expected = [
        (3, 6, 1, day("2011-01-01"), day("2011-09-30"), 3, 2, 2 / 3),
        (3, 6, 2, day("2011-04-01"), day("2011-12-31"), 2, 2, 1.0),
        (3, 6, 3, day("2011-07-01"), day("2012-03-31"), 0, 0, None),
        (6, 6, 1, day("2011-01-01"), day("2011-12-31"), 3, 3, 1.0),
    ]
    assert_same_rows(
        reports.window_length_sweep(spark, shop).filter(
            "obs_months >= 3 AND label_months = 6"
        ),
        expected,
    )


def test_late_lines_change_labels_only_in_published_windows(spark, shop):
    changes_df = reports.late_label_changes(spark, shop)
    expected = [
        ("2", 1, "flipped", 1, 0, 10, 10.01),
        ("3", 1, "removed", 1, None, 0, None),
        ("6", 3, "added", None, 1, None, 0.0),
    ]
    assert (
        sorted(
            changes_df.withColumn(
                "new_value_churn", changes_df.new_value_churn.cast("double")
            ).collect()
        )
        == expected
    )


def test_open_repurchase_gaps_stay_in_risk_set_until_censored(spark, shop):
    expected = [
        (0, 0, 2, 10, 1.0),
        (10, 0, 1, 8, 1.0),
        (90, 2, 0, 7, 5 / 7),
        (91, 1, 1, 5, 4 / 7),
        (305, 1, 0, 3, 8 / 21),
        (365, 0, 2, 2, 8 / 21),
    ]
    assert_same_rows(reports.repurchase_gap_curve(spark, shop), expected)


def test_score_reasons_break_ties_by_name_and_exclude_scores_at_threshold(spark, shop):
    reasons = [
        (1, "recency_days", math.log(3)),
        (2, "invoices_buy", 1.0),
        (3, "total_products", 1.0),
    ]
    assert_same_rows(
        scoring.churn_score_reasons(spark, shop),
        [("m", "5", *reason, 0.75) for reason in reasons],
    )


def test_retention_targets_break_ties_lexicographically_by_customer_id(spark, shop):
    expected = [
        (1, "10", 8, 0.5, 4.0, 4 / 11),
        (2, "3", 8, 0.5, 4.0, 4 / 11),
        (3, "5", 4, 0.75, 3.0, 3 / 11),
    ]
    assert_same_rows(
        scoring.retention_target_list(spark, shop).drop("model_name"), expected
    )


def test_tied_scores_share_a_decile(spark, shop):
    expected = [
        (1, 1, 1, 0.9, 1.0, 2.5, 0.5),
        (3, 2, 1, 0.6, 0.5, 1.25, 1.0),
        (7, 1, 0, 0.3, 0.0, 0.0, 1.0),
        (9, 1, 0, 0.1, 0.0, 0.0, 1.0),
    ]
    assert_same_rows(
        metrics.score_decile_lift(spark, shop).drop("model_name"), expected
    )


def test_threshold_is_exclusive_and_sweep_selects_lowest_on_ties(spark, shop):
    rows_by_cutoff = {
        row.cutoff_percent: row
        for row in metrics.decision_threshold_sweep(spark, shop).collect()
    }
    assert [percent for percent in range(101) if rows_by_cutoff[percent].is_best] == [
        30
    ]
    expected = [
        (29, 1, 2, 0, 2, 0.6, 0.5, 1.0, 2 / 3),
        (30, 2, 1, 0, 2, 0.8, 2 / 3, 1.0, 0.8),
        (60, 3, 0, 1, 1, 0.8, 1.0, 0.5, 2 / 3),
        (90, 3, 0, 2, 0, 0.6, 0.0, 0.0, 0.0),
    ]
    assert_same_rows([rows_by_cutoff[case[0]][1:-1] for case in expected], expected)


def test_feature_drift_requires_consecutive_windows_and_detects_distribution_shift(
    features,
):
    drift_df = profiles.feature_drift(features).filter(
        "feature IN ('recency_days', 'value_buys', 'return_rate')"
    )
    expected = [
        (2, "recency_days", 2, 2, 0.0, 2.0, 1.0),
        (2, "value_buys", 2, 1, 2.0, 2.0, None),
        (2, "return_rate", 2, 2, 0.0, 0.0, None),
    ]
    assert_same_rows(drift_df, expected)


def test_correlations_use_pairwise_complete_rows(features):
    correlations = profiles.feature_correlations(features).collect()
    expected = [
        ("value_buys", "recency_days", 3, 1.0),
        ("value_buys", "churn", 3, 0.5),
        ("recency_days", "churn", 5, 2 / math.sqrt(8 * 1.2)),
    ]
    assert len(correlations) == 190
    assert_same_rows(
        [row for row in correlations if row.correlation is not None], expected
    )
