"""Tests for the query plan the cleaning audit uses to detect duplicate invoice lines."""

import re

from ebbline.analysis.audits import audit_cleaning_rules
from ebbline.plans import sizing
from tests.building import NAN, make_line, make_lines_df
from tests.comparing import assert_same_rows
from tests.test_plans import capture_plan


def test_full_rows_are_shuffled_once_into_bounded_partitions(
    spark, monkeypatch, capsys
):
    duplicates = [
        make_line(customer, "2011-01-01")
        for customer in (NAN, NAN, None, None, 0.0, -0.0)
    ]
    hash_collisions = [
        make_line(1, "2011-01-01", invoice_no=a, stock_code=b)
        for a, b in (("A", None), (None, "A"))
    ]
    unique_lines = [make_line(2, "2011-01-01", invoice_no=str(n)) for n in range(66)]
    monkeypatch.setattr(sizing, "MAX_GROUPS_PER_TASK", 1)

    audit_df = audit_cleaning_rules(
        make_lines_df(spark, duplicates + hash_collisions + unique_lines)
    )

    shuffles = re.findall(
        r"hashpartitioning\((.*), (\d+)\)", capture_plan(audit_df, capsys)
    )
    assert [
        int(num_partitions) >= 74
        for keys, num_partitions in shuffles
        if "line_hash" in keys or "stock_code" in keys
    ] == [True]
    assert_same_rows(
        audit_df.drop("amount"),
        [("201101", "no_customer", 4, 2, 4), ("201101", "kept", 70, 1, 70)],
    )
