"""Expressions for parsing and validating invoice line fields."""

import re
from collections.abc import Sequence

from pyspark.sql import Column

from ebbline.functions.sql import text_literal

# An invoice is a cancellation if its number starts with an upper-case C. Null if invoice_no is null.
IS_CANCELLATION = "startswith(invoice_no, 'C')"

_INT64_LIMIT = float(2**63)

# Regex for each numeric field of a datetime pattern.
_FIELD_DIGITS = {
    "yyyy": "[1-9][0-9]{3}",
    **{letter: "[0-9]{1,2}" for letter in "MdHms"},
    **{2 * letter: "[0-9]{2}" for letter in "MdHms"},
}


def is_valid_customer_id(customer_id: Column) -> Column:
    """Check that a numeric customer ID is not null, NaN or outside the int64 range."""
    return (
        customer_id.isNotNull()
        & (customer_id >= -_INT64_LIMIT)
        & (customer_id < _INT64_LIMIT)
    )


def format_customer_id(customer_id: Column) -> Column:
    """Truncate a numeric customer ID to an integer and cast it to a string: 20417.75 becomes '20417'."""
    return customer_id.try_cast("bigint").cast("string")


def is_product(description: Column, excluded_descriptions: Sequence[str]) -> Column:
    """Check that a description is not in the exclusion list. A null description counts as a product."""
    return description.isNull() | ~description.isin(*excluded_descriptions)


def month_number(date_sql: str) -> str:
    """Return SQL for the month of a date or ``timestamp_ntz`` as a yyyyMM integer."""
    return f"(year({date_sql}) * 100 + month({date_sql}))"


def month_label(date_sql: str) -> str:
    """Return SQL for the month of a date as a yyyyMM string, or 'unknown' for a null date."""
    return f"coalesce(date_format(date({date_sql}), 'yyyyMM'), 'unknown')"


def parse_timestamp_sql(input_sql: str, pattern: str) -> str:
    """Return SQL that parses a string as ``timestamp_ntz``, yielding null on failure.

    ``from_csv`` is the only parser that accepts a pattern, ignores the session time zone and never raises. It is
    slow, so it is only a fallback for strings that cannot be rewritten in ISO format.
    """
    options = rf"map('timestampNTZFormat', {text_literal(pattern)}, 'sep', '\t')"
    from_csv_sql = f"from_csv({input_sql}, 'parsed timestamp_ntz', {options}).parsed"
    iso_sql = _to_iso_timestamp_sql(input_sql, pattern)
    return (
        from_csv_sql
        if iso_sql is None
        else f"coalesce(try_cast({iso_sql} AS timestamp_ntz), {from_csv_sql})"
    )


def _to_iso_timestamp_sql(input_sql: str, pattern: str) -> str | None:
    """Return SQL that rewrites a timestamp string in ISO format. Non-matching input yields an unparseable string.

    Return None unless the pattern consists of delimited numeric fields, from the year down to at least the day.
    """
    tokens = re.split("([-./: ]+)", pattern)
    field_letters = [field[:1] for field in tokens[::2]]
    iso_order = "yMdHms"[: max(3, len(field_letters))]
    if sorted(field_letters) != sorted(iso_order) or not _FIELD_DIGITS.keys() >= set(
        tokens[::2]
    ):
        return None
    regex = "".join(
        f"({_FIELD_DIGITS[token]})" if token in _FIELD_DIGITS else re.escape(token)
        for token in tokens
    )
    replacement = "{}-{}-{} {}:{}:{}".format(
        *(f"${field_letters.index(letter) + 1}" for letter in iso_order), 0, 0, 0
    )
    return f"regexp_replace({input_sql}, {text_literal(rf'(?s)\A{regex}\z|.+')}, {text_literal(replacement)})"


def parse_date_sql(input_sql: str, pattern: str | None) -> str:
    """Return SQL that parses a date using a Spark datetime pattern (ISO if None), yielding null on failure."""
    return f"try_cast({input_sql if pattern is None else parse_timestamp_sql(input_sql, pattern)} AS date)"
