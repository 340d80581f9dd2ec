"""Tests comparing pairwise correlations with ``statistics.correlation``."""

import math
import random
import statistics
from itertools import combinations

import pytest

from ebbline.analysis.correlations import pairwise_correlations
from tests.building import table
from tests.comparing import assert_same_rows

COLUMNS = ["plain", "far from zero", "gappy", "flat.beside gappy", "absent"]
SCHEMA = ", ".join(f"`{name}` double" for name in COLUMNS)


def make_random_row(rng: random.Random) -> tuple:
    base_value = rng.gauss()
    nullable_value = rng.choice([None, math.nan, base_value**3, rng.random()])
    constant_when_paired = (
        0.1
        if nullable_value is not None and not math.isnan(nullable_value)
        else rng.random()
    )
    return (
        base_value,
        rng.choice([None, 1e7 + base_value + rng.gauss()]),
        nullable_value,
        constant_when_paired,
        None,
    )


def correlation(rows: list[tuple], a: int, b: int) -> tuple:
    complete_pairs = [
        (row[a], row[b])
        for row in rows
        if None not in (row[a], row[b]) and not math.isnan(row[a] + row[b])
    ]
    has_variance = complete_pairs and all(
        len(set(values)) > 1 for values in zip(*complete_pairs)
    )
    return (
        COLUMNS[a],
        COLUMNS[b],
        len(complete_pairs),
        statistics.correlation(*zip(*complete_pairs)) if has_variance else None,
    )


@pytest.mark.parametrize(
    ("row_count", "partitions"), [(0, 1), (1, 3), (25_000, 1), (600, 7)]
)
def test_correlations_use_pairwise_complete_rows(spark, row_count, partitions):
    rng = random.Random(row_count)
    rows = [make_random_row(rng) for _ in range(row_count)]
    actual_df = pairwise_correlations(
        table(spark, rows, SCHEMA).repartitionByRange(partitions, "plain"), COLUMNS
    )
    assert_same_rows(
        actual_df,
        [correlation(rows, a, b) for a, b in combinations(range(len(COLUMNS)), 2)],
    )
