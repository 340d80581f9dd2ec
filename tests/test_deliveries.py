"""Tests for locale-specific delivery formats and record reconciliation. The malformed files are synthetic."""

import json
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ebbline.cli import main
from ebbline.jobs.etl import run_csv_etl
from ebbline.jobs.ingest import ingest_sources
from ebbline.operators.cleaning import normalize_date
from ebbline.sources.csv_files import read_export_files
from ebbline.sources.csv_lines import CsvOptions
from ebbline.sources.deliveries import CsvDelivery, ParquetDelivery, PreparedTable
from tests.building import CSV_HEADER, day, make_line, make_lines_df
from tests.comparing import assert_same_rows
from tests.test_csv import make_csv_record


def test_report_includes_hidden_files_encoding_errors_and_fully_rejected_file(
    spark, tmp_path
):
    files = {
        "a.csv": [make_csv_record(), make_csv_record(country="España")],
        "_b.csv": [make_csv_record()],
        "deep/er/.c.csv": [make_csv_record()],
        "_drafts/d.csv": [make_csv_record()],
        "month_first.csv": [make_csv_record(invoice_date="12/1/2010 8:26")] * 3,
    }
    for name, records in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(
            "\n".join([CSV_HEADER, *records]).encode("latin-1")
        )
    (tmp_path / "in" / "_SUCCESS").touch()

    report = run_csv_etl(spark, str(tmp_path / "in"), str(tmp_path / "out")).intake

    assert (report.accepted, report.rejected, report.reasons) == (
        1,
        4,
        {"bad_encoding": 1, "bad_value": 3},
    )
    assert report.unread_files == [
        f"file:{tmp_path}/in/{name}" for name in ("_b.csv", "_drafts", "deep/er/.c.csv")
    ]
    assert spark.read.parquet(report.quarantine).count() == 4
    assert (
        json.loads((tmp_path / "out" / "intake.json").read_text())["unread_files"]
        == report.unread_files
    )
    with pytest.raises(ValueError, match="_b.csv"):
        read_export_files(spark, tmp_path / "in" / "_b.csv")


@pytest.mark.usefixtures("spark")
def test_etl_command_fails_if_all_records_are_rejected(tmp_path, capsys):
    (tmp_path / "shop.csv").write_text(
        "\n".join([CSV_HEADER, make_csv_record(invoice_date="12/1/2010 8:26")])
    )
    command = [
        "etl",
        str(tmp_path / "shop.csv"),
        str(tmp_path / "out"),
        "--source",
        "csv",
    ]
    assert main(command) == 1
    assert "quarantine.parquet" in capsys.readouterr().err
    assert main([*command, "--timestamp-format", "M/d/yyyy H:mm"]) == 0
    report = json.loads(capsys.readouterr().out)
    assert (report["accepted"], report["rejected"]) == (1, 0) and report[
        "dataset"
    ].endswith("201012_201012.parquet")


@pytest.mark.usefixtures("either_plan")
def test_multiline_parsing_handles_file_splits_and_unbalanced_quotes(spark, tmp_path):
    descriptions = [
        "plain",
        "two\nlines",
        "\n",
        "\n",
        "\r\nends\r",
        'a "quoted"\n\n,word,\n',
        "long\n" * 300,
    ] * 5
    records = [
        make_csv_record(
            quantity=str(n), description='"' + text.replace('"', '""') + '"'
        )
        for n, text in enumerate(descriptions)
    ]
    malformed_lines = [make_csv_record(description='7" FRAME'), '1,A,"cut off']
    content = "\r\n".join(
        [CSV_HEADER, *records[:8], *malformed_lines, *records[8:], ""]
    )
    (tmp_path / "notes.csv").write_bytes(content.encode())
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "1000")

    parsed_df = read_export_files(
        small_split_session, tmp_path, CsvOptions(quoted_line_breaks=True)
    )

    expected = [
        (content[: content.index(record)].count("\n") + 1, n, descriptions[n])
        for n, record in enumerate(records)
    ]
    assert_same_rows(
        parsed_df.filter("reason IS NULL").select("line_no", "quantity", "description"),
        expected,
    )
    assert_same_rows(
        parsed_df.filter("reason IS NOT NULL").select("raw_line"),
        [(line,) for line in malformed_lines],
    )


def test_adjacent_multiline_records_do_not_produce_spurious_record(spark, tmp_path):
    # Each record's last line and the next record's first line would also form a valid ten-field record.
    multiline_record = make_csv_record(invoice_no='"\n"')
    ambiguous_record = make_csv_record(stock_code='",,,,,,,,,\n"')
    (tmp_path / "tricky.csv").write_text(
        "\n".join([CSV_HEADER, multiline_record, ambiguous_record, ambiguous_record])
    )
    parsed_df = read_export_files(spark, tmp_path, CsvOptions(quoted_line_breaks=True))
    assert_same_rows(
        parsed_df.select("line_no", "reason"), [(2, None), (4, None), (6, None)]
    )


def test_each_delivery_is_read_with_its_own_options(spark, tmp_path):
    localized_record = (
        "1;A;'L''été; 5 € \"x\" \\';2;05.01.2011;-2,5;7,0;España;False;,25".encode(
            "cp1252"
        )
    )
    malformed_records = [
        localized_record.replace(b"\x80", b"\x81"),
        localized_record.replace(b",25", b".25"),
    ]
    records = [
        CSV_HEADER.replace(",", ";").encode(),
        localized_record,
        *malformed_records,
    ]
    (tmp_path / "local.csv").write_bytes(b"\n".join(records))
    options = CsvOptions(
        ";",
        timestamp_format="dd.MM.yyyy",
        encoding="windows-1252",
        quote="'",
        decimal_mark=",",
    )
    sales = [
        make_line(8, None, stock_code=text)
        for text in ("9/1/2024 8:26", "13/1/2024 8:26", None)
    ]
    string_dates_df = make_lines_df(spark, sales).withColumn(
        "invoice_date", F.col("stock_code")
    )
    string_dates_df.coalesce(1).write.parquet(str(tmp_path / "typed"))
    deliveries = {
        "csv": CsvDelivery(str(tmp_path / "local.csv"), options),
        "parquet": ParquetDelivery(str(tmp_path / "typed"), "M/d/yyyy H:mm"),
        "table": PreparedTable(string_dates_df, "d/M/yyyy H:mm"),
    }

    lines_path, reports = ingest_sources(spark, deliveries, str(tmp_path / "out"))

    lines_df = spark.read.parquet(lines_path)
    assert [(report.accepted, report.reasons) for report in reports.values()] == [
        (1, {"bad_encoding": 1, "bad_value": 1}),
        (2, {"bad_value": 1}),
        (3, {}),
    ]
    expected = (
        'L\'été; 5 € "x" \\',
        2,
        day("2011-01-05"),
        Decimal("-2.5"),
        "7",
        "España",
        False,
        Decimal("0.25"),
    )
    assert lines_df.filter("source = 'csv'").first()[3:] == expected
    parsed_dates_df = lines_df.filter(
        "source != 'csv' AND invoice_date IS NOT NULL"
    ).selectExpr("source", "string(invoice_date)")
    assert_same_rows(
        parsed_dates_df,
        [("parquet", "2024-09-01"), ("table", "2024-01-09"), ("table", "2024-01-13")],
    )
    (rejected,) = spark.read.parquet(reports["parquet"].quarantine).collect()
    assert (
        "typed" in rejected.file_name
        and rejected.line_no == 2
        and "13/1/2024" in rejected.raw_line
    )
    with pytest.raises(PySparkException, match="Not a date of the form"):
        normalize_date(string_dates_df, "M/d/yyyy H:mm").collect()


@pytest.mark.parametrize(
    "options",
    [{"quote": ","}, {"decimal_mark": "'"}, {"encoding": "UTF-16"}, {"encoding": "x"}],
)
def test_invalid_options_are_rejected(options):
    with pytest.raises(ValueError):
        CsvOptions(**options)
