"""Tests for quantiles, Tukey fences and winsorization."""

import math

import numpy as np
import pytest

from ebbline.operators.outliers import approx_tukey_fences, tukey_fences, winsorize
from ebbline.plans.quantiles import exact_quantiles
from tests.building import NAN, table
from tests.comparing import assert_same_rows

GROUPS = {
    "spread": ([1, 2, 3, 100, None, NAN], [1.0, 2.0, 3.0, 65.5, None, None]),
    "flat": ([-7, 0, 0, 0, 0], [0.0] * 5),
    "months": ([1, 11, 11, 12, 12], [9.5, 11.0, 11.0, 12.0, 12.0]),
    "no values": ([None], [None]),
    None: ([0, 0, 0, 0, 1000], [0.0, 0.0, 0.0, 0.0, 1000.0]),
}


@pytest.fixture
def examples(spark):
    rows = [
        (group, i, value)
        for group, (values, _) in GROUPS.items()
        for i, value in enumerate(values)
    ]
    return table(spark, rows, "shop string, row_no int, `net.value` double")


@pytest.fixture(scope="module")
def samples() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(1)
    return {
        "heavy tail": rng.standard_cauchy(30_000),
        "ties": rng.integers(0, 4, 5_003).astype(float),
        "gap at the quartile": np.r_[rng.random(1_000), 1e9 + rng.random(3_000)],
        "just sketched": rng.random(1_002),
        "pair": np.array([1.0, 2.0]),
        "single": np.array([-3.0]),
    }


def make_samples_df(spark, samples):
    rows = [
        (name, value, -value)
        for name, values in samples.items()
        for value in values.tolist()
    ]
    return table(spark, rows, "name string, up double, down double").repartition(6)


@pytest.mark.usefixtures("either_plan")
def test_tukey_fences_match_known_values(examples):
    assert_same_rows(
        tukey_fences(examples, ["net.value"], "shop").drop("feature"),
        [
            ("spread", 4, 1.75, 27.25, -36.5, 65.5),
            ("flat", 5, 0.0, 0.0, 0.0, 0.0),
            ("months", 5, 11.0, 12.0, 9.5, 13.5),
            ("no values", 0, None, None, None, None),
        ],
    )


@pytest.mark.usefixtures("either_plan")
def test_winsorize_preserves_rows_and_nulls(examples):
    expected = [
        (group, i, value)
        for group, (_, values) in GROUPS.items()
        for i, value in enumerate(values)
    ]
    assert_same_rows(winsorize(examples, ["net.value"], "shop"), expected)


@pytest.mark.usefixtures("either_plan")
def test_exact_quantiles_match_numpy(spark, samples):
    probabilities = [0.75, 0.0, 0.25, 0.251, 0.5, 1.0]
    expected = [
        (name, column, len(values), np.quantile(sign * values, probabilities).tolist())
        for name, values in samples.items()
        for column, sign in (("up", 1), ("down", -1))
    ]
    assert_same_rows(
        exact_quantiles(
            make_samples_df(spark, samples), "name", ["up", "down"], probabilities
        ),
        expected,
    )


def test_approx_quartiles_are_within_rank_error_bound(spark, samples):
    fences = approx_tukey_fences(
        make_samples_df(spark, samples), ["up"], "name"
    ).collect()
    assert len(fences) == len(samples)
    for row in fences:
        sorted_values = np.sort(samples[row.name])
        n = len(samples[row.name])
        assert row.value_count == n
        assert row.upper_fence == row.q3 + 1.5 * (row.q3 - row.q1)
        for p, estimate in ((0.25, row.q1), (0.75, row.q3)):
            min_rank = max(1, math.floor((p - 0.001) * n))
            max_rank = min(n, math.ceil((p + 0.001) * n + 1))
            assert (
                sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]
            )
