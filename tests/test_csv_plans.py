"""Tests for per-line CSV parsing optimizations. The malformed dates are synthetic."""

import pytest

from ebbline.functions.lines import parse_timestamp_sql
from ebbline.plans.materialize import materialize
from ebbline.plans.sizing import broadcast_if_small
from ebbline.sources import csv_files, csv_lines, csv_records
from ebbline.sources.csv_lines import CsvOptions
from tests.building import CSV_HEADER, table
from tests.test_csv import make_csv_record
from tests.test_plans import capture_plan

DATES = [
    *(
        "28.03.2021 02:30:00",
        "29.02.2024 23:59:59",
        "29.02.2023 00:00:00",
        "01.01.2020 24:00:00",
        "1.1.2020 0:0:0",
    ),
    *(
        "01.01.2020 00:00:60",
        "01.01.0000 00:00:00",
        "10.10.1582 00:00:00",
        "28.03.2021 02:30:00\n",
        "28.03.2021",
    ),
    *(
        "9/1/2024 8:26",
        "09/01/2024 08:26",
        "009/1/2024 8:26",
        "13/1/2024 8:26",
        "9/1/2024 8:6",
        '"9/1/2024 8:26"',
    ),
    *(" 9/1/2024 8:26", "2021-03-28 02:30:00", "2021", "", None),
]


def test_header_validation_skips_data_rows_and_parsing_uses_codegen(
    spark, tmp_path, monkeypatch, capsys
):
    spy_targets = {
        csv_lines: broadcast_if_small,
        csv_files: materialize,
        csv_records: broadcast_if_small,
    }
    captured_dfs = {module: [] for module in spy_targets}
    for module, func in spy_targets.items():
        monkeypatch.setattr(
            module,
            func.__name__,
            lambda df, calls=captured_dfs[module], original=func: calls.append(df)
            or original(df),
        )
    (tmp_path / "a.csv").write_text(
        "\r\n".join(
            [CSV_HEADER, make_csv_record(description='"two\nlines"'), make_csv_record()]
        )
    )

    parsed_df = csv_files.read_export_files(
        spark, str(tmp_path), CsvOptions(quoted_line_breaks=True)
    )

    assert sorted(parsed_df.select("line_no", "reason").collect()) == [
        (2, None),
        (4, None),
    ]
    assert "Join" not in capture_plan(captured_dfs[csv_lines][0], capsys)
    assert "lambdafunction" not in capture_plan(captured_dfs[csv_files][-1], capsys)
    assert not any(
        "file_name" in keys_df.columns for keys_df in captured_dfs[csv_records]
    )


@pytest.mark.parametrize(
    "pattern",
    ["dd.MM.yyyy HH:mm:ss", "M/d/yyyy H:mm", "dd.MM.yyyy", "yyyy", "M/d/yyyy h:mm"],
)
def test_timestamp_parsing_matches_from_csv(spark, pattern):
    reference_sql = rf"from_csv(text, 'at timestamp_ntz', map('timestampNTZFormat', '{pattern}', 'sep', '\t')).at"
    dates_df = table(spark, [(text,) for text in DATES], "text string")
    exprs = [
        f"string({expr})"
        for expr in (parse_timestamp_sql("text", pattern), reference_sql)
    ]
    actual, expected = zip(*dates_df.selectExpr(*exprs).collect())
    assert actual == expected and any(expected)
