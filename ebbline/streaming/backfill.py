"""Backfill a streaming job from a stored table.

Rows are written unchanged, in a few batches, to the job's input folder. The job resumes from its
checkpoint for each batch, as it would on a scheduled run, and can then continue with live files in
the same folder. Rerunning a backfill skips the batches already written.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.sources.csv_files import write_export_files
from ebbline.sources.storage import is_complete, join_path
from ebbline.sources.tables import write_table
from ebbline.streaming.job import StreamJob
from ebbline.streaming.lines import CsvIngestion

PORTIONS = 3


def backfill(
    job: StreamJob,
    df: DataFrame,
    time_column: str,
    input_path: str,
    portions: int = PORTIONS,
) -> None:
    """Replay ``df`` in equal date ranges, oldest first. Rows with a null timestamp go in the last batch."""
    day = F.unix_date(F.col(time_column).cast("date"))
    first_day, num_days = df.agg(F.min(day), F.max(day) - F.min(day) + 1).first()
    batch_index = F.coalesce(
        F.floor((day - F.lit(first_day)) * portions / F.lit(num_days)),
        F.lit(portions - 1),
    )
    _deliver_batches(
        job,
        [df.filter(batch_index == i) for i in range(portions)],
        write_table,
        input_path,
    )


def backfill_exports(
    job: CsvIngestion, exports: DataFrame, input_path: str, portions: int = PORTIONS
) -> None:
    """Replay archived exports as whole CSV files. The job must read with ``RESTORED_CSV_OPTIONS``."""
    batch_index = F.pmod(F.xxhash64("file_name"), F.lit(portions))
    _deliver_batches(
        job,
        [exports.filter(batch_index == i) for i in range(portions)],
        write_export_files,
        input_path,
    )


def _deliver_batches(
    job: StreamJob,
    portions: Iterable[DataFrame],
    write_fn: Callable[[DataFrame, str], object],
    input_path: str,
) -> None:
    for batch_no, batch_df in enumerate(portions, start=1):
        location = join_path(input_path, f"backfill-{batch_no}")
        if not is_complete(job.spark, location):
            write_fn(batch_df, location)
        job.catch_up(input_path)
