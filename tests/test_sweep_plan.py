"""Tests for partition sizing in the window length sweep."""

import datetime

from pyspark.sql import functions as F

from ebbline.analysis import labels
from ebbline.operators.cleaning import clean_lines
from ebbline.operators.rollup import daily_totals
from ebbline.operators.windows import window_rows
from ebbline.plans import sizing
from ebbline.plans.materialize import materialize
from tests.building import day, make_line, make_lines_df
from tests.comparing import assert_same_rows


def test_partitions_are_sized_by_row_count_after_fan_out(spark, monkeypatch):
    sales = [
        make_line(n % 1_000, str(day("2011-01-01") + datetime.timedelta(n * 7 % 600)))
        for n in range(2_000)
    ]
    daily_df = materialize(daily_totals(clean_lines(make_lines_df(spark, sales))))
    expected = labels.window_length_sweep(daily_df).collect()
    captured_dfs = []
    monkeypatch.setattr(sizing, "MAX_GROUPS_PER_TASK", 500)
    monkeypatch.setattr(
        labels,
        "window_rows",
        lambda *args: captured_dfs.append(window_rows(*args)) or captured_dfs[-1],
    )

    assert_same_rows(labels.window_length_sweep(daily_df), expected)

    partition_sizes = [
        row["count"]
        for row in captured_dfs[0].groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) > 15_000 and max(partition_sizes) < 1_200
