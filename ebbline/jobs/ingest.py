"""Ingest deliveries: accept valid lines, quarantine malformed records and report the counts of both."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.config import DEFAULT_CONFIG, ChurnConfig
from ebbline.operators.cleaning import clean_lines, normalize_date
from ebbline.plans.concurrency import run_concurrently
from ebbline.schemas import CLEAN_TYPES, LINE_COLUMNS, LINE_TYPES
from ebbline.sources.csv_lines import accepted_lines, rejected_lines
from ebbline.sources.deliveries import Delivery
from ebbline.sources.storage import join_path, write_checkpoint
from ebbline.sources.tables import table_path, write_table


@dataclass(frozen=True)
class IngestionReport:
    """A delivery's accepted and rejected record counts before cleaning. Also written to ``intake.json``."""

    accepted: int
    rejected: int
    reasons: Mapping[str, int]
    quarantine: str
    unread_files: Sequence[str]


@dataclass(frozen=True)
class IngestionResult:
    """The path of the accepted lines and the ingestion report. All other lines except headers are quarantined."""

    lines: str
    intake: IngestionReport

    @property
    def quarantine(self) -> str:
        """The path of the quarantine table."""
        return self.intake.quarantine


def ingest(
    parsed: DataFrame, output_folder: str, unread_files: Sequence[str] = ()
) -> IngestionResult:
    """Write parsed lines, overwriting earlier output. Materialize ``parsed`` first, as it is read repeatedly."""
    write_lines = partial(
        write_table, accepted_lines(parsed), table_path(output_folder, "invoice_lines")
    )
    quarantine_and_report = partial(account_for, parsed, output_folder, unread_files)
    return IngestionResult(
        *run_concurrently(parsed.sparkSession, [write_lines, quarantine_and_report])
    )


def account_for(
    parsed: DataFrame, output_folder: str, unread_files: Sequence[str] = ()
) -> IngestionReport:
    """Quarantine rejected records with their file, line number, text and reason, and write the ingestion report."""
    reason_counts = dict(parsed.groupBy("reason").count().collect())
    accepted_count = reason_counts.pop(None, 0)
    quarantine_path = write_table(
        rejected_lines(parsed).hint("rebalance"),
        table_path(output_folder, "quarantine"),
    )
    report = IngestionReport(
        accepted_count,
        sum(reason_counts.values()),
        reason_counts,
        quarantine_path,
        list(unread_files),
    )
    write_checkpoint(
        parsed.sparkSession, join_path(output_folder, "intake.json"), asdict(report)
    )
    if report.rejected and not accepted_count:
        logging.getLogger(__name__).warning(
            "All %d records were rejected; see %s", report.rejected, quarantine_path
        )
    return report


def clean_accepted_lines(
    parsed: DataFrame, delivery: Delivery, config: ChurnConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return a delivery's accepted records as clean lines."""
    lines = accepted_lines(parsed).select(*LINE_COLUMNS)
    return (
        clean_lines(lines, config.excluded_descriptions)
        if delivery.needs_cleaning
        else normalize_date(lines)
    )


def ingest_sources(
    spark: SparkSession,
    deliveries: Mapping[str, Delivery],
    output_folder: str,
    config: ChurnConfig = DEFAULT_CONFIG,
) -> tuple[str, dict[str, IngestionReport]]:
    """Write named deliveries of different formats to one typed table of clean lines with a ``source`` column.

    Returns the table path and a report per delivery. Each delivery's quarantine is in a subfolder named after it.
    """
    typed_columns = [
        F.col(name).cast(sql_type)
        for name, sql_type in (LINE_TYPES | CLEAN_TYPES).items()
    ]

    def ingest_delivery(name: str) -> tuple[DataFrame, IngestionReport]:
        parsed, unread_files = deliveries[name].parse(spark)
        lines = clean_accepted_lines(parsed, deliveries[name], config).select(
            F.lit(name).alias("source"), *typed_columns
        )
        return lines, account_for(parsed, join_path(output_folder, name), unread_files)

    tables, reports = zip(
        *run_concurrently(
            spark, [partial(ingest_delivery, name) for name in deliveries]
        )
    )
    path = write_table(
        reduce(DataFrame.union, tables), table_path(output_folder, "clean_lines")
    )
    return path, dict(zip(deliveries, reports))
