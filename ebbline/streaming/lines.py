"""Streaming jobs that write cleaned invoice lines from the live feed and from incoming CSV exports."""

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ebbline.config import DEFAULT_CONFIG, ChurnConfig
from ebbline.functions.lines import month_label
from ebbline.functions.sql import with_sql_columns, aliased_columns
from ebbline.jobs.ingest import IngestionReport
from ebbline.operators.feed import deduplicate_feed
from ebbline.plans.concurrency import run_concurrently
from ebbline.plans.materialize import materialize
from ebbline.schemas import CLEAN_TYPES, FEED_TYPES, MONEY_SUM_TYPE
from ebbline.sources.csv_files import (
    EXPORT_PATH_SQL,
    parse_files,
    scan_files,
    unread_files,
)
from ebbline.sources.csv_lines import (
    DEFAULT_CSV_OPTIONS,
    CsvOptions,
    accepted_lines,
    rejected_lines,
)
from ebbline.sources.keyed_table import KeyedTable
from ebbline.sources.storage import read_checkpoint, write_checkpoint
from ebbline.sources.tables import overwrite_partitions, read_or_empty, write_table
from ebbline.streaming.job import StreamJob

_TOTAL_TYPES = {
    "invoice_month": "string",
    "line_count": "bigint",
    "file_count": "bigint",
    "customers": "bigint",
    "units": "bigint",
    "amount": MONEY_SUM_TYPE,
}

_SUBTOTAL_AGGREGATIONS = {
    "line_count": "count(*)",
    "units": "sum(quantity)",
    "amount": "sum(total_price)",
}
_EXPORT_FILTER = "FILTER (WHERE export IS NOT NULL)"
_TOTAL_AGGREGATIONS = {
    "file_count": "count(DISTINCT export)",
    "customers": "count(DISTINCT customer_id)",
    **{
        name: f"coalesce(sum({name}) {_EXPORT_FILTER}, 0)"
        for name in _SUBTOTAL_AGGREGATIONS
    },
}


class CleanLines(StreamJob):
    """Appends each cleaned feed line to ``<folder>/lines`` exactly once, no matter how late a duplicate arrives."""

    input_types = FEED_TYPES

    def result(self) -> DataFrame:
        return read_or_empty(self.spark, self._path("lines"), FEED_TYPES | CLEAN_TYPES)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        lines = deduplicate_feed(self._clean(stream))
        return lines.writeStream.format("parquet").option("path", self._path("lines"))


class CsvIngestion(StreamJob):
    """Ingests each CSV export that arrives in a folder once, and maintains monthly totals of the cleaned lines.

    Cleaned lines go to ``<folder>/lines`` and rejected ones to ``<folder>/quarantine``. Each batch overwrites its
    own partition in both, so retries are idempotent. Files that Spark skips because of their
    names are logged at each start and listed by ``intake``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        config: ChurnConfig = DEFAULT_CONFIG,
        options: CsvOptions = DEFAULT_CSV_OPTIONS,
    ) -> None:
        super().__init__(spark, folder, config)
        self.options = options
        self.totals = KeyedTable(
            spark, self._path("totals"), _TOTAL_TYPES, ["invoice_month"]
        )
        self._inbox: str | None = None

    def watch(self, input_dir: str) -> DataFrame:
        """Stream the raw text of the CSV exports in ``input_dir``. Files must be complete when they arrive."""
        self._inbox = input_dir
        unread_files(self.spark, input_dir)
        return scan_files(self.spark.readStream, input_dir, self.options)

    def result(self) -> DataFrame:
        return self.totals.read()

    def intake(self) -> IngestionReport:
        """Report cumulative accepted and rejected record counts, and the skipped files in the watched folder."""
        _, reason_counts = read_checkpoint(self.spark, self._path("verdicts.json")) or (
            None,
            {},
        )
        accepted_count = reason_counts.pop("accepted", 0)
        skipped_files = (
            [] if self._inbox is None else unread_files(self.spark, self._inbox)
        )
        return IngestionReport(
            accepted_count,
            sum(reason_counts.values()),
            reason_counts,
            self._path("quarantine"),
            skipped_files,
        )

    def compact(self) -> list[str]:
        return self.totals.compact()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._load)

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_files(batch_df, self.options)
        lines = self._clean(accepted_lines(parsed))
        outputs = {"lines": lines, "quarantine": rejected_lines(parsed)}
        write_tasks = [
            partial(write_table, df, self._path(name, f"batch={batch_id}"))
            for name, df in outputs.items()
        ]
        aggregation_tasks = [
            partial(self._add_to_totals, lines, batch_id),
            partial(self._count_verdicts, parsed, batch_id),
        ]
        run_concurrently(self.spark, write_tasks + aggregation_tasks)

    def _count_verdicts(self, parsed: DataFrame, batch_id: int) -> None:
        last_batch_id, previous_counts = read_checkpoint(
            self.spark, self._path("verdicts.json")
        ) or (None, {})
        if last_batch_id != batch_id:
            batch_counts = dict(
                parsed.fillna({"reason": "accepted"})
                .groupBy("reason")
                .count()
                .collect()
            )
            write_checkpoint(
                self.spark,
                self._path("verdicts.json"),
                [batch_id, Counter(previous_counts) + Counter(batch_counts)],
            )

    def _add_to_totals(self, lines: DataFrame, batch_id: int) -> None:
        """Recompute the totals for the months in this batch.

        Distinct counts are not additive, so each batch stores its export paths and customer IDs by month.
        """
        keys = ["invoice_month", "export", "customer_id"]
        subtotals = materialize(
            with_sql_columns(
                lines,
                {
                    "invoice_month": month_label("invoice_date"),
                    "export": EXPORT_PATH_SQL,
                },
            )
            .groupingSets(
                [["invoice_month", "export"], ["invoice_month", "customer_id"]], *keys
            )
            .agg(*aliased_columns(_SUBTOTAL_AGGREGATIONS | {"batch": f"{batch_id}L"}))
        )
        if months := subtotals.selectExpr("collect_set(invoice_month)").first()[0]:
            overwrite_partitions(
                subtotals, self._path("subtotals"), "invoice_month", "batch"
            )
            reader = self.spark.read.schema(subtotals.schema).option(
                "basePath", self._path("subtotals")
            )
            affected_subtotals = reader.parquet(
                *(self._path("subtotals", f"invoice_month={month}") for month in months)
            )
            self.totals.upsert(
                affected_subtotals.groupBy("invoice_month").agg(
                    *aliased_columns(_TOTAL_AGGREGATIONS)
                )
            )
