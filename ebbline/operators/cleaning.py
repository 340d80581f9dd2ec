"""Cleaning of raw invoice lines. The steps never shuffle and also support streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.config import NON_PRODUCT_DESCRIPTIONS
from ebbline.functions.lines import (
    format_customer_id,
    parse_date_sql,
    is_valid_customer_id,
    is_product,
    month_label,
)
from ebbline.functions.sql import aliased_columns
from ebbline.schemas import require_lines

UNKNOWN_PERIOD = "unknown_unknown"


def clean_lines(
    lines: DataFrame,
    excluded: Sequence[str] = NON_PRODUCT_DESCRIPTIONS,
    timestamp_format: str | None = None,
) -> DataFrame:
    """Drop anonymous and non-product lines, truncate timestamps to dates and normalize customer ids to strings.

    Duplicate lines are kept, and extra columns pass through.
    """
    require_lines(lines, "the invoice lines")
    return (
        lines.transform(drop_anonymous)
        .transform(exclude_descriptions, excluded)
        .transform(normalize_date, timestamp_format)
        .transform(canonical_customer_id)
    )


def drop_anonymous(lines: DataFrame) -> DataFrame:
    """Drop the lines without a valid customer id."""
    return lines.filter(is_valid_customer_id(_parse_customer_id(lines)))


def exclude_descriptions(
    lines: DataFrame, excluded: Sequence[str] = NON_PRODUCT_DESCRIPTIONS
) -> DataFrame:
    """Drop the lines whose description is exactly one of ``excluded``."""
    return lines.filter(is_product(F.col("description"), excluded))


def normalize_date(lines: DataFrame, timestamp_format: str | None = None) -> DataFrame:
    """Convert ``invoice_date`` to a date.

    Strings must be ISO or match ``timestamp_format``, a Spark pattern such as ``M/d/yyyy H:mm``; anything else
    fails the job. Read the lines as a delivery to quarantine malformed rows instead.
    """
    raw_date = F.col("invoice_date")
    if timestamp_format is None or dict(lines.dtypes)["invoice_date"] != "string":
        return lines.withColumn("invoice_date", raw_date.cast("date"))
    parse_error = F.raise_error(
        F.concat(F.lit(f"Not a date of the form {timestamp_format}: "), raw_date)
    )
    parsed_date = F.coalesce(
        F.expr(parse_date_sql("invoice_date", timestamp_format)), parse_error
    )
    return lines.withColumn("invoice_date", F.when(raw_date.isNotNull(), parsed_date))


def canonical_customer_id(lines: DataFrame) -> DataFrame:
    """Normalize ``customer_id`` to its integer part as a string, or null if it is invalid."""
    numeric_id = _parse_customer_id(lines)
    return lines.withColumn(
        "customer_id",
        F.when(is_valid_customer_id(numeric_id), format_customer_id(numeric_id)),
    )


def data_period(lines: DataFrame) -> DataFrame:
    """Return one row with the first and last invoice month as yyyyMM, or 'unknown' if no line has a date."""
    months = {
        "data_start": month_label("min(invoice_date)"),
        "data_end": month_label("max(invoice_date)"),
    }
    return lines.agg(*aliased_columns(months))


def period_name(lines: DataFrame) -> str:
    """Format the ``data_period`` as ``START_END``, for naming outputs derived from the lines."""
    return "_".join(data_period(lines).first())


def get_boundary_months(*periods: str) -> list[str]:
    """Return the start and end months of each period, skipping unknown ones."""
    return [
        month for period in periods for month in period.split("_") if month.isdigit()
    ]


def merge_periods(*periods: str) -> str:
    """Return the period that spans all the given periods."""
    months = get_boundary_months(*periods)
    return f"{min(months)}_{max(months)}" if months else UNKNOWN_PERIOD


def _parse_customer_id(lines: DataFrame) -> Column:
    """Parse ``customer_id`` as a number. Strings such as '13085.0' are cast to decimal to avoid precision loss."""
    column = F.col("customer_id")
    return (
        column.try_cast("decimal(38,18)")
        if dict(lines.dtypes)["customer_id"] == "string"
        else column
    )
