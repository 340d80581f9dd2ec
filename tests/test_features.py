"""Tests for building features from invoice lines, using hand-calculated expected values."""

import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbline import ChurnConfig, SchemaError
from ebbline.operators.cleaning import clean_lines, period_name
from ebbline.operators.feature_table import (
    build_current_features,
    build_raw_features,
    recent_rollup,
)
from ebbline.operators.features import churn_labels
from ebbline.operators.leak_free import leak_free_features
from ebbline.operators.rollup import daily_rollup, daily_totals
from ebbline.operators.windows import (
    CALENDAR_COLUMNS,
    join_label_periods,
    window_calendar,
)
from tests.building import (
    NAN,
    make_edge_case_lines,
    day,
    make_line,
    make_lines_df,
    table,
)
from tests.comparing import assert_same_rows

EXAMPLE_LINES = [
    # Retained by a purchase on the first day of the label period.
    make_line(1, "2010-12-01 08:26", 2, 10, invoice_no="100"),
    make_line(1, "2010-12-01 08:27", 1, 20, invoice_no="100", stock_code="B"),
    make_line(
        1, "2011-01-10 09:00", 4, 10, invoice_no="101", stock_code="C", description=None
    ),
    make_line(1, "2011-01-10 09:00", 10, 10, invoice_no="101", stock_code="D"),
    make_line(1, "2011-01-15 10:00", -1, -5, invoice_no="C102"),
    make_line(1, "2011-03-01 10:00", 2, 10),
    make_line(1, "2011-01-05 10:00", 1, 99, description="Manual"),
    # Label-period spend is exactly at the churn threshold.
    make_line(2, "2010-12-05 10:00", 10, 50),
    make_line(2, "2011-02-05 10:00", 10, 50),
    make_line(2, "2011-05-20 10:00", 4, 20),
    # Has only a return, which still sets the observation period's reference date.
    make_line(3, "2011-02-25 10:00", -2, -10, invoice_no="C107"),
    # Two countries on one date, and only a return in the label period.
    make_line(4, "2011-02-01 10:00", 1, 5),
    make_line(4, "2011-02-01 11:00", 3, 15, country="FR"),
    make_line(4, "2011-05-31 10:00", -1, -5, invoice_no="C110"),
    # Inactive in the label period, with a negative net value in the observation period.
    make_line(5, "2011-01-20 10:00", 3, 0, stock_code="E"),
    make_line(5, "2011-01-20 11:00", -1, -5, invoice_no="C112"),
    # Zero net quantity on one day and zero net value on the next.
    make_line(6, "2011-01-05 10:00", 1, 5),
    make_line(6, "2011-01-05 11:00", -1, -4, invoice_no="C114"),
    make_line(6, "2011-01-06 10:00", 1, 0),
    make_line(None, "2011-01-05 10:00"),
    make_line(7, "2011-06-02 10:00", country=None),
]


@pytest.fixture(scope="module")
def example(spark):
    return clean_lines(make_lines_df(spark, EXAMPLE_LINES))


def collect_window_calendar(
    spark,
    start_date: datetime.date,
    end_date: datetime.date,
    obs_months: int,
    label_months: int,
):
    daily_df = table(
        spark, [(start_date, 1), (end_date, 1)], "invoice_date date, items_net bigint"
    )
    return sorted(
        window_calendar(daily_df, ChurnConfig(obs_months, label_months))
        .select(*CALENDAR_COLUMNS)
        .collect()
    )


def test_period_includes_lines_dropped_by_rollup(example):
    assert example.count() == 19
    assert period_name(example) == "201012_201106"


def test_daily_rollup(example):
    expected = [
        ("1", "2010-12-01", "UK", 1, 0, 2, 0, 3, 0, 3, 30, 0, 30),
        ("1", "2011-01-10", "UK", 1, 0, 2, 0, 14, 0, 14, 20, 0, 20),
        ("1", "2011-01-15", "UK", 0, 1, 0, 1, 0, -1, -1, 0, -5, -5),
        ("1", "2011-03-01", "UK", 1, 0, 1, 0, 2, 0, 2, 10, 0, 10),
        ("2", "2010-12-05", "UK", 1, 0, 1, 0, 10, 0, 10, 50, 0, 50),
        ("2", "2011-02-05", "UK", 1, 0, 1, 0, 10, 0, 10, 50, 0, 50),
        ("2", "2011-05-20", "UK", 1, 0, 1, 0, 4, 0, 4, 20, 0, 20),
        ("3", "2011-02-25", "UK", 0, 1, 0, 1, 0, -2, -2, 0, -10, -10),
        ("4", "2011-02-01", "FR", 1, 0, 1, 0, 3, 0, 3, 15, 0, 15),
        ("4", "2011-02-01", "UK", 1, 0, 1, 0, 1, 0, 1, 5, 0, 5),
        ("4", "2011-05-31", "UK", 0, 1, 0, 1, 0, -1, -1, 0, -5, -5),
        ("5", "2011-01-20", "UK", 1, 1, 1, 1, 3, -1, 2, 0, -5, -5),
    ]
    assert sorted(daily_rollup(example).collect()) == [
        (customer_id, day(invoice_date), *rest)
        for customer_id, invoice_date, *rest in expected
    ]


def test_features(example):
    expected = {
        "customer_id": ["1", "2", "4", "5"],
        "window_id": [1, 1, 1, 1],
        "total_products": [16, 20, 4, 2],
        "total_products_buys": [17, 20, 4, 3],
        "value_buys": [50.0, 100.0, 20.0, 0.0],
        "products_unique_buys": [2, 1, 1, 1],
        "avg_invoice_buy": [25.0, 50.0, 10.0, 0.0],
        "invoices_buy": [2, 2, 2, 1],
        "total_products_return": [2, 1, 1, 1],
        "value_return": [-5.0, 0.0, 0.0, -5.0],
        "products_unique_return": [2, 1, 1, 1],
        "avg_invoice_return": [-5.0, 0.0, 0.0, -5.0],
        "invoices_return": [1, 0, 0, 1],
        "total_value_obs": [45.0, 100.0, 20.0, -5.0],
        "total_value_std": [14.719601, 0.0, 5.0, 0.0],
        "return_rate": [0.117647, 0.05, 0.25, 0.333333],
        "return_value_rate": [-0.1, 0.0, 0.0, None],
        "recency_days": [41, 20, 24, 36],
        "customer_longevity": [170, 166, 108, 120],
        "avg_days_between_purchases": [22, 62, 24, 36],
        "month_frecuency": [1, 2, 2, 1],
        "churn": [0, 1, 1, 1],
    }
    features_df = build_raw_features(example)
    assert features_df.columns == list(expected)
    assert_same_rows(features_df, zip(*expected.values()), tolerance=1e-6)


def test_customer_ids_are_truncated_to_integer_strings(spark):
    raw_ids = [
        20417.0,
        20417.75,
        -0.5,
        9876543210123.0,
        -(2.0**63),
        2.0**63,
        float("inf"),
        NAN,
        None,
    ]
    cleaned_df = clean_lines(
        make_lines_df(spark, [make_line(raw_id, None) for raw_id in raw_ids])
    )
    expected = ["20417", "20417", "0", "9876543210123", "-9223372036854775808"]
    assert [row.customer_id for row in cleaned_df.collect()] == expected


def test_cleaning_parses_string_ids_and_dates_and_preserves_extra_columns(spark):
    lines_df = make_lines_df(spark, [make_line(1, None)]).drop(
        "customer_id", "invoice_date"
    )
    string_input_df = lines_df.selectExpr(
        "*",
        "explode(array('9007199254740993.0', 'guest')) AS customer_id",
        "'2011-01-05 23:59:00' AS invoice_date",
        "'T1' AS till",
    )
    cleaned_df = clean_lines(string_input_df).select(
        "customer_id", "invoice_date", "till"
    )
    assert cleaned_df.collect() == [("9007199254740993", day("2011-01-05"), "T1")]


def test_cleaning_accepts_empty_exclusion_list(spark):
    assert (
        clean_lines(
            make_lines_df(spark, [make_line(1, None, description="Manual")]),
            excluded=(),
        ).count()
        == 1
    )


def test_cleaning_reports_missing_columns_and_type_mismatches(spark):
    lines_df = make_lines_df(spark, [])
    with pytest.raises(SchemaError, match="quantity, country"):
        clean_lines(lines_df.drop("country", "quantity"))
    with pytest.raises(SchemaError, match="quantity is string, not bigint"):
        clean_lines(lines_df.withColumn("quantity", lines_df.quantity.cast("string")))


def test_amounts_net_to_exactly_zero(spark):
    lines_df = make_lines_df(
        spark,
        [make_line(1, "2011-01-05", 1, value) for value in ("0.1", "0.2", "-0.3")],
    )
    assert daily_rollup(clean_lines(lines_df)).isEmpty()


def test_threshold_is_compared_exactly(spark):
    sales = [make_line(customer, "2011-01-01", 1, "0.0024") for customer in (1, 2)]
    sales += [
        make_line(1, "2011-06-30", 1, "0.0003"),
        make_line(2, "2011-06-30", 1, "0.0004"),
    ]
    daily_df = daily_totals(clean_lines(make_lines_df(spark, sales)))
    labels_df = churn_labels(
        daily_df, window_calendar(daily_df), ChurnConfig(churn_threshold=0.125)
    )
    assert dict(labels_df.select("customer_id", "churn").collect()) == {"1": 1, "2": 0}


@pytest.mark.parametrize(
    ("first", "last", "lengths", "count", "last_window"),
    [
        (
            "2010-11-30",
            "2011-08-27",
            (3, 3),
            2,
            ["2011-02-28", "2011-05-27", "2011-05-28", "2011-08-27"],
        ),
        (
            "2010-11-30",
            "2011-08-26",
            (3, 3),
            1,
            ["2010-11-30", "2011-02-27", "2011-02-28", "2011-05-27"],
        ),
        (
            "2011-01-01",
            "2011-05-31",
            (1, 3),
            2,
            ["2011-02-01", "2011-02-28", "2011-03-01", "2011-05-31"],
        ),
    ],
)
def test_calendar_propagates_month_end_clamping(
    spark, first, last, lengths, count, last_window
):
    assert collect_window_calendar(spark, day(first), day(last), *lengths)[-1] == (
        count,
        *map(day, last_window),
    )


def test_insufficient_history_produces_no_windows(spark):
    assert (
        collect_window_calendar(spark, day("2011-01-01"), day("2011-06-29"), 3, 3) == []
    )


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.dates(day("2019-12-25"), day("2020-03-01")),
    st.integers(1, 13),
    st.integers(1, 7),
)
def test_observation_periods_have_no_gaps_or_overlaps(
    spark, first, obs_months, label_months
):
    last = day("2024-03-01")
    windows = collect_window_calendar(spark, first, last, obs_months, label_months)
    assert [window.window_id for window in windows] == list(range(1, len(windows) + 1))
    assert [window.obs_ini for window in windows] == [first] + [
        window.churn_ini for window in windows[:-1]
    ]
    assert all((window.churn_ini - window.obs_end).days == 1 for window in windows)
    assert 0 <= (last - windows[-1].churn_end).days < 31 * obs_months


@pytest.mark.parametrize("lengths", [(0, 3), (3, -1), (1.5, 3)])
def test_window_lengths_must_be_positive_integers(lengths):
    with pytest.raises(ValueError, match="positive"):
        ChurnConfig(*lengths)


def test_daily_row_joins_to_every_overlapping_label_period(spark):
    sales = [
        make_line(1, "2011-01-01"),
        make_line(2, "2011-04-15"),
        make_line(3, "2011-12-31"),
    ]
    daily_df = daily_totals(clean_lines(make_lines_df(spark, sales)))
    joined_df = join_label_periods(
        daily_df, window_calendar(daily_df, ChurnConfig(1, 3))
    ).filter("customer_id = '2'")
    assert sorted(row.window_id for row in joined_df.collect()) == [1, 2, 3]


def test_features_do_not_depend_on_order_or_partitioning(spark):
    sales = make_edge_case_lines(400, "2020-01-31", 400, seed=8)
    expected_df = build_raw_features(
        clean_lines(make_lines_df(spark, sales).coalesce(1))
    )
    assert_same_rows(
        build_raw_features(
            clean_lines(make_lines_df(spark, sales[::-1]).repartition(7))
        ),
        expected_df,
    )


def test_leak_free_features_ignore_label_period(spark, example):
    label_period_df = clean_lines(
        make_lines_df(spark, [make_line(5, "2011-05-30", 9, 900, stock_code="Z")])
    )
    assert_same_rows(
        leak_free_features(example.union(label_period_df)).drop("churn"),
        leak_free_features(example).drop("churn"),
    )


def test_current_period_ignores_trailing_zero_net_days(spark):
    sales = [
        make_line(1, "2011-02-28"),
        make_line(2, "2011-03-01"),
        make_line(3, "2011-05-31"),
        make_line(4, "2011-08-15", value=0),
    ]
    current_df = build_current_features(
        recent_rollup(clean_lines(make_lines_df(spark, sales)))
    )
    assert_same_rows(
        current_df.select(
            "customer_id", "as_of", "observed_value", "customer_longevity"
        ),
        [(customer, day("2011-05-31"), Decimal("10.0000"), None) for customer in "23"],
    )
