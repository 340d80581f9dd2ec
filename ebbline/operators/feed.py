"""Incremental feed of lines that arrive after the historical load. Rows with the same ``line_id`` are duplicates."""

from pyspark.sql import DataFrame

from ebbline.schemas import require_columns


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed on ``line_id``."""
    require_columns(feed, ["line_id"], "the feed")
    return feed.dropDuplicates(["line_id"])


def split_late_lines(
    feed: DataFrame, allowed_lateness_days: int
) -> tuple[DataFrame, DataFrame]:
    """Split the feed into on-time lines, posted within ``allowed_lateness_days`` of the sale, and late lines.

    Lateness depends only on ``posted_at`` and ``invoice_date``, not on arrival time, so replays are deterministic.
    """
    is_late = f"datediff(date(posted_at), date(invoice_date)) > {allowed_lateness_days}"
    return feed.filter(f"({is_late}) IS NOT TRUE"), feed.filter(is_late)
