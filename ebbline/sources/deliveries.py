"""Input sources for invoice lines: CSV files, Parquet files or an already cleaned DataFrame.

``parse`` returns every record with the ten line columns, ``file_name``, ``line_no`` and a rejection ``reason``
that is null for valid records. Rejected records also have their ``raw_line``.
"""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.functions.lines import parse_date_sql
from ebbline.schemas import LINE_COLUMNS, require_lines
from ebbline.sources.csv_files import parse_files, scan_files, unread_files
from ebbline.sources.csv_lines import DEFAULT_CSV_OPTIONS, CsvOptions
from ebbline.sources.storage import DEFAULT_STORE_CONFIG, ObjectStoreConfig
from ebbline.sources.tables import normalize_column_names


@dataclass(frozen=True)
class CsvDelivery:
    """Raw invoice lines in a CSV file or a folder of CSV files."""

    location: str
    options: CsvOptions = DEFAULT_CSV_OPTIONS
    storage: ObjectStoreConfig = DEFAULT_STORE_CONFIG
    needs_cleaning: ClassVar[bool] = True

    def parse(self, spark: SparkSession) -> tuple[DataFrame, list[str]]:
        """Return the parsed records with any rejection reasons, and the files that were not read."""
        self.storage.attach(spark, self.location)
        raw_df = scan_files(spark.read, self.location, self.options)
        return parse_files(raw_df, self.options), unread_files(spark, self.location)


@dataclass(frozen=True)
class ParquetDelivery:
    """Invoice lines in Parquet. String dates must be ISO or match the Spark pattern ``timestamp_format``."""

    location: str
    timestamp_format: str | None = None
    storage: ObjectStoreConfig = DEFAULT_STORE_CONFIG
    needs_cleaning: bool = True

    def parse(self, spark: SparkSession) -> tuple[DataFrame, list[str]]:
        """Return the parsed records, numbered from 1 in each file, and the files that were not read."""
        self.storage.attach(spark, self.location)
        lines = spark.read.parquet(str(self.location))
        metadata = lines.metadataColumn("_metadata")
        records = _validate_typed_lines(
            lines,
            metadata["file_path"],
            metadata["row_index"] + 1,
            self.timestamp_format,
        )
        return records, unread_files(spark, self.location)


@dataclass(frozen=True)
class PreparedTable:
    """Invoice lines cleaned upstream. No lines are dropped, and customer IDs are left unchanged."""

    lines: DataFrame
    timestamp_format: str | None = None
    needs_cleaning: ClassVar[bool] = False

    def parse(self, spark: SparkSession) -> tuple[DataFrame, list[str]]:
        """Return the parsed records with null file names and line numbers, and an empty list of unread files."""
        return (
            _validate_typed_lines(
                self.lines,
                F.lit(None).cast("string"),
                F.lit(None).cast("long"),
                self.timestamp_format,
            ),
            [],
        )


Delivery = CsvDelivery | ParquetDelivery | PreparedTable


def _validate_typed_lines(
    lines: DataFrame, file_name: Column, line_no: Column, timestamp_format: str | None
) -> DataFrame:
    """Validate typed invoice lines. A row is rejected only if its date string cannot be parsed."""
    lines = normalize_column_names(
        lines.withColumns({"file_name": file_name, "line_no": line_no})
    )
    require_lines(lines, "the invoice lines")
    date = F.col("invoice_date")
    has_invalid_date = F.lit(False)
    if dict(lines.dtypes)["invoice_date"] == "string":
        date = F.expr(parse_date_sql("invoice_date", timestamp_format))
        has_invalid_date = F.isnotnull("invoice_date") & date.isNull()
    validation_cols = {
        "invoice_date": date,
        "raw_line": F.when(has_invalid_date, F.to_json(F.struct(*LINE_COLUMNS))),
        "reason": F.when(has_invalid_date, "bad_value"),
    }
    return lines.select("file_name", "line_no", *LINE_COLUMNS).withColumns(
        validation_cols
    )
