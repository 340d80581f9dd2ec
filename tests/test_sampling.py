"""Tests for sampling stratified by month."""

from collections import Counter

import pytest

from ebbline.operators.sampling import monthly_sample
from tests.building import day, table

SCHEMA = "invoice_date date, item string"


def test_sample_is_size_capped_deterministic_and_without_replacement(spark):
    rows = [(day("2011-01-05"), str(i % 40) if i % 9 else None) for i in range(60)]
    rows += [(day("2011-02-28"), "copy")] * 3 + [(None, "undated")]
    sample = sorted(monthly_sample(table(spark, rows, SCHEMA), size=50).collect())

    expected = [(day("2011-01-01"), n, 60) for n in range(1, 51)] + [
        (day("2011-02-01"), n, 3) for n in (1, 2, 3)
    ]
    assert [row[:3] for row in sample] == expected
    assert Counter(row[3:] for row in sample) <= Counter(rows)
    assert (
        sorted(
            monthly_sample(
                table(spark, rows[::-1], SCHEMA).repartition(5), size=50
            ).collect()
        )
        == sample
    )
    assert (
        sorted(monthly_sample(table(spark, rows, SCHEMA), size=50, seed=7).collect())
        != sample
    )


def test_sampling_is_uniform_with_duplicate_rows(spark):
    months, size = 400, 10
    # In each month, a third of the rows are identical, a third are duplicate pairs and a third are unique.
    lines = spark.range(months * 300).selectExpr(
        "add_months(DATE '1980-01-01', int(id DIV 300)) AS invoice_date",
        "int(id % 300 DIV 100) AS kind",
        "CASE id % 300 DIV 100 WHEN 0 THEN 0 WHEN 1 THEN id DIV 2 ELSE id END AS item",
    )
    counts = Counter(row.kind for row in monthly_sample(lines, size).collect())
    assert counts.total() == months * size
    assert [counts[kind] / counts.total() for kind in range(3)] == pytest.approx(
        [1 / 3] * 3, abs=0.025
    )


def test_large_sample_has_exact_size(spark):
    lines = spark.range(3000).selectExpr("DATE '2011-01-05' AS invoice_date", "id")
    sample = monthly_sample(lines, size=1200).collect()
    assert len(sample) == len({row.id for row in sample}) == 1200


def test_size_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        monthly_sample(table(spark, [], SCHEMA), size=0)
