"""Tests for reading CSV exports. The malformed lines are synthetic."""

import datetime
import gzip
from decimal import Decimal

import pytest

from ebbline.jobs.ingest import ingest
from ebbline.plans.materialize import materialize
from ebbline.schemas import EXPORT_HEADERS, LINE_COLUMNS
from ebbline.sources import csv_files
from ebbline.sources.csv_files import (
    EXPORT_PATH_SQL,
    RESTORED_CSV_OPTIONS,
    read_export_files,
    write_export_files,
)
from ebbline.sources.csv_lines import CsvOptions, parse_exports
from tests.building import CSV_HEADER, EXPORT_SCHEMA, table
from tests.comparing import assert_same_rows

FIELDS = dict(
    zip(
        EXPORT_HEADERS,
        ["1", "A", "MUG", "2", "2011-01-05 10:00:00", "2.5", "7.0", "UK", "False", "5"],
    )
)


def make_csv_record(**overrides: str) -> str:
    return ",".join({**FIELDS, **overrides}.values())


def make_exports_df(spark, **files: list[str]):
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return table(spark, rows, EXPORT_SCHEMA)


def parse(spark, lines: list[str]):
    return (
        parse_exports(make_exports_df(spark, only=[CSV_HEADER, *lines]))
        .orderBy("line_no")
        .collect()
    )


def test_parses_valid_values(spark):
    cases = [
        ("description", '"7"" FRAME, RED"', '7" FRAME, RED'),
        ("description", " S\\M ", " S\\M "),
        (
            "description",
            '"' + 'long, ""text"" ' * 20_000 + '"',
            'long, "text" ' * 20_000,
        ),
        ("description", '""""', '"'),
        ("country", '"NA"', None),
        ("country", '""', None),
        ("country", "na", "na"),
        ("stock_code", "007", "007"),
        ("quantity", '"-9223372036854775808"', -(2**63)),
        ("unit_price", "0.00005", Decimal("0.0001")),
        ("unit_price", "-1.23455", Decimal("-1.2346")),
        ("total_price", "", None),
        ("customer_id", "NaN", None),
        ("invoice_date", "2012-02-29", datetime.datetime(2012, 2, 29)),
        ("invoice_date", "2011-03-27T01:30:00", datetime.datetime(2011, 3, 27, 1, 30)),
        ("is_cancelled", "True", True),
    ]
    rows = parse(
        spark,
        [make_csv_record(**{column: raw_value}) for column, raw_value, _ in cases],
    )
    assert [(row.reason, row[case[0]]) for row, case in zip(rows, cases)] == [
        (None, case[2]) for case in cases
    ]


def test_invalid_values_are_rejected(spark):
    invalid_values = {
        "quantity": ["2.0", " 2", "1e3", "9223372036854775808", "2\u2028", "\u0662"],
        "unit_price": ["1e2", "99999999999999.99995", '"1,5"', "."],
        "customer_id": ["guest", "Infinity", "7d", "9" * 400],
        "is_cancelled": ["true", "1"],
        "invoice_date": [
            "2011-02-29",
            "2011-1-5",
            "2011-01-05 24:00:00",
            "2011-01-05 10:00",
            "0000-01-01",
        ],
    }
    lines = [
        make_csv_record(**{column: value})
        for column, values in invalid_values.items()
        for value in values
    ] + [CSV_HEADER]
    assert [(row.raw_line, row.reason) for row in parse(spark, lines)] == [
        (line, "bad_value") for line in lines
    ]


def test_malformed_lines_are_rejected_before_value_validation(spark):
    misquoted = [
        '"open',
        'in"side',
        '"closed" late',
        ' "spaced"',
        '"two\nlines"',
        "return\r",
    ]
    lines = [
        "",
        make_csv_record() + ",",
        make_csv_record(quantity="x")[:-2],
        *(make_csv_record(description=value) for value in misquoted),
    ]
    assert [row.reason for row in parse(spark, lines)] == ["bad_shape"] * len(lines)


def test_each_file_is_parsed_with_its_own_header(spark):
    def reverse_fields(line: str) -> str:
        return ",".join(reversed(line.split(",")))

    exports_df = make_exports_df(
        spark,
        plain=[CSV_HEADER, make_csv_record()],
        reordered=[
            f'Till,"Till",{reverse_fields(CSV_HEADER)}',
            f"1,2,{reverse_fields(make_csv_record())}",
        ],
        lacking=[CSV_HEADER.replace("Country", "country"), make_csv_record()],
        repeating=[f"{CSV_HEADER},Country", f"{make_csv_record()},UK"],
        misquoted=[f'{CSV_HEADER},"', ""],
    )
    rows_by_file = {row.file_name: row for row in parse_exports(exports_df).collect()}
    assert (
        rows_by_file["plain"].reason is None
        and rows_by_file["reordered"][1:] == rows_by_file["plain"][1:]
    )
    assert {
        rows_by_file[name].reason for name in ("lacking", "repeating", "misquoted")
    } == {"bad_header"}


@pytest.mark.usefixtures("either_plan")
def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [CSV_HEADER] + [
        "" if n % 50 == 0 else make_csv_record(quantity=str(n)) for n in range(2, 401)
    ]
    content = "\r\n".join(lines).encode()
    (tmp_path / "in" / "nested").mkdir(parents=True)
    (tmp_path / "in" / "big.csv").write_bytes(content)
    (tmp_path / "in" / "nested" / "big.csv.gz").write_bytes(gzip.compress(content))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "3000")

    paths = ingest(
        read_export_files(small_split_session, tmp_path / "in"), tmp_path / "out"
    )

    accepted_df = spark.read.parquet(paths.lines).select("line_no", "quantity")
    assert_same_rows(accepted_df, [(n, n) for n in range(2, 401) if n % 50] * 2)
    rejected_df = spark.read.parquet(paths.quarantine).drop("file_name")
    assert_same_rows(
        rejected_df, [(n, "", "bad_shape") for n in range(50, 400, 50)] * 2
    )


def test_reader_options(spark, tmp_path):
    lines = [
        CSV_HEADER,
        make_csv_record(
            invoice_date="3/27/2011 1:30", description='"CAF\u00c9, 1"', country="?"
        ),
        make_csv_record(),
    ]
    (tmp_path / "old.csv").write_bytes(
        "\n".join(lines).replace(",", "|").encode("latin-1")
    )
    options = CsvOptions(
        delimiter="|",
        null_tokens=("?",),
        timestamp_format="M/d/yyyy H:mm",
        encoding="ISO-8859-1",
    )
    first, second = (
        read_export_files(spark, tmp_path / "old.csv", options)
        .orderBy("line_no")
        .collect()
    )
    assert (first.reason, first.description, first.country) == (
        None,
        "CAF\u00c9| 1",
        None,
    )
    assert first.invoice_date == datetime.datetime(2011, 3, 27, 1, 30)
    assert second.reason == "bad_value"


def test_large_export_is_restored_as_part_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "LINES_PER_PART", 10)
    exports_df = make_exports_df(
        spark,
        large=[
            CSV_HEADER,
            *(make_csv_record(quantity=str(n)) for n in range(25)),
            "cut",
        ],
    )
    write_export_files(
        materialize(exports_df.orderBy(exports_df.line_no.desc())), str(tmp_path)
    )
    (middle_part,) = tmp_path.glob("file_name=large/part=1/part-*")
    assert middle_part.read_text().splitlines() == [
        CSV_HEADER,
        *(make_csv_record(quantity=str(n)) for n in range(8, 18)),
    ]

    restored_df = read_export_files(spark, tmp_path, RESTORED_CSV_OPTIONS)
    assert_same_rows(
        restored_df.select(*LINE_COLUMNS, "reason"),
        parse_exports(exports_df).select(*LINE_COLUMNS, "reason"),
    )
    assert restored_df.selectExpr(
        "count(DISTINCT file_name)", f"count(DISTINCT {EXPORT_PATH_SQL})"
    ).first() == (3, 1)
