"""Parse raw CSV lines into typed invoice lines, with a rejection reason for each malformed line.

Spark's CSV reader applies one schema by position and silently repairs invalid quoting. Column order varies
between exports and malformed lines must be quarantined, so lines are split with built-in string functions
and column positions are resolved from each file's header.
"""

import codecs
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ebbline.functions.lines import parse_timestamp_sql
from ebbline.functions.sql import with_sql_columns, text_literal
from ebbline.plans.sizing import broadcast_if_small
from ebbline.schemas import EXPORT_HEADERS, LINE_COLUMNS, LINE_TYPES

# Field values parsed as null, whether or not they are quoted.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Rejection reasons in order of precedence. Lines read from a file can also be rejected with bad_encoding.
REJECTION_REASONS = ("bad_header", "bad_shape", "bad_value")

_INTEGER = r"[+-]?[0-9]+"
_PLAIN_NUMBER = "[+-]?(?:[0-9]++[{mark}]?[0-9]*+|[{mark}][0-9]++)"
_ISO_TIMESTAMP = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?"
)


@dataclass(frozen=True)
class CsvOptions:
    """CSV format options for export files. Quoting follows RFC 4180, and whitespace is not trimmed.

    Attributes:
        delimiter: The field separator character.
        null_tokens: Field values to parse as null.
        timestamp_format: A Spark datetime pattern for non-ISO timestamps, such as ``M/d/yyyy H:mm``.
        encoding: ``UTF-8``, or a single-byte, ASCII-compatible encoding such as
            ``ISO-8859-1`` or ``windows-1252``.
        line_separator: The line terminator in files. By default, LF, CR and CRLF are all accepted.
        quote: The quote character, escaped inside a field by doubling it.
        decimal_mark: The decimal separator, either a point or a comma.
        quoted_line_breaks: Whether files may contain multiline quoted fields. If so, records must end in LF or CRLF.
        max_record_lines: The maximum number of lines per record. A quote left open for longer is treated as
            malformed, and the line that opened it is rejected.
    """

    delimiter: str = ","
    null_tokens: tuple[str, ...] = NULL_TOKENS
    timestamp_format: str | None = None
    encoding: str = "UTF-8"
    line_separator: str | None = None
    quote: str = '"'
    decimal_mark: str = "."
    quoted_line_breaks: bool = False
    max_record_lines: int = 10_000

    def __post_init__(self) -> None:
        if (
            len(self.delimiter) != 1
            or len(self.quote) != 1
            or len({self.delimiter, self.quote, "\r", "\n"}) != 4
        ):
            raise ValueError(
                f"Delimiter and quote must be different characters, got {self.delimiter + self.quote!r}"
            )
        if self.decimal_mark not in (".", ","):
            raise ValueError(
                f"The decimal mark must be a point or a comma, got {self.decimal_mark!r}"
            )
        if self.quoted_line_breaks and self.line_separator not in (None, "\n", "\r\n"):
            raise ValueError("Records with quoted line breaks must end in LF or CRLF")
        self.byte_table()

    def byte_table(self) -> str | None:
        """Return the byte-to-character decoding table, with U+FFFD for undefined bytes, or None for UTF-8."""
        try:
            codec = codecs.lookup(self.encoding)
        except LookupError as error:
            raise ValueError(str(error)) from None
        if codec.name == "utf-8":
            return None
        table = "".join(
            codec.incrementaldecoder("replace").decode(bytes([byte]))
            for byte in range(256)
        )
        if len(table) != 256 or table[:128] != bytes(range(128)).decode():
            raise ValueError(
                f"{self.encoding} is neither UTF-8 nor a one-byte extension of ASCII"
            )
        return table


DEFAULT_CSV_OPTIONS = CsvOptions()


def parse_exports(
    exports: DataFrame, options: CsvOptions = DEFAULT_CSV_OPTIONS
) -> DataFrame:
    """Run ``parse_lines`` on rows of ``file_name``, ``line_no`` and ``raw_line``, using line 1 as the header."""
    return parse_lines(
        exports.filter("line_no != 1"), exports.filter("line_no = 1"), options
    )


def parse_lines(
    lines: DataFrame, headers: DataFrame, options: CsvOptions = DEFAULT_CSV_OPTIONS
) -> DataFrame:
    """Add the ten typed columns and a rejection ``reason``, which is null for accepted lines.

    Both inputs need ``file_name`` and ``raw_line``, and ``headers`` must have at most one row per file.
    ``raw_line`` is retained only for rejected lines. Lines flagged by an optional ``undecodable`` column are rejected.
    """
    layouts = broadcast_if_small(_parse_headers(headers, options))
    split_df = with_sql_columns(
        lines.join(layouts, "file_name", "left"), {"fields": split_fields(options)}
    )

    # Use one column per field to get codegen; a higher-order function over the array would be interpreted.
    text_cols = {name: f"_{name}_text" for name in LINE_COLUMNS}
    extracted_df = with_sql_columns(
        split_df,
        {
            col: f"get(fields, get(positions, {i}))"
            for i, col in enumerate(text_cols.values())
        },
    )
    unquoted_df = with_sql_columns(
        extracted_df, {col: _unquote(col, options) for col in text_cols.values()}
    )
    nullified_df = with_sql_columns(
        unquoted_df, {col: _nullify_tokens(col, options) for col in text_cols.values()}
    )
    typed_df = with_sql_columns(
        nullified_df,
        {
            name: _strict_cast(col, LINE_TYPES[name], options)
            for name, col in text_cols.items()
        },
    )

    cast_failed = " OR ".join(
        f"({name} IS NULL AND {col} IS NOT NULL)"
        for name, col in text_cols.items()
        if LINE_TYPES[name] != "string"
    )
    reason = f"""CASE
        WHEN positions IS NULL THEN 'bad_header'
        WHEN {"undecodable" if "undecodable" in lines.columns else "false"} THEN 'bad_encoding'
        WHEN fields IS NULL OR size(fields) != field_count THEN 'bad_shape'
        WHEN {cast_failed} THEN 'bad_value'
    END"""
    validated_df = typed_df.selectExpr(
        *lines.drop("undecodable").columns, *LINE_COLUMNS, f"{reason} AS reason"
    )
    return with_sql_columns(
        validated_df, {"raw_line": "if(reason IS NULL, NULL, raw_line)"}
    )


def accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines with their file name, line number and typed columns."""
    return parsed_df.filter("reason IS NULL").select(
        "file_name", "line_no", *LINE_COLUMNS
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their file name, line number, raw text and rejection reason."""
    return parsed_df.filter("reason IS NOT NULL").select(
        "file_name", "line_no", "raw_line", "reason"
    )


def _parse_headers(headers: DataFrame, options: CsvOptions) -> DataFrame:
    """Return the field count and column positions for files whose header lists each required column exactly once."""
    required_headers = f"array({', '.join(map(text_literal, EXPORT_HEADERS.values()))})"
    return (
        with_sql_columns(
            headers,
            {
                "names": f"transform({split_fields(options)}, field -> {_unquote('field', options)})"
            },
        )
        .filter(
            f"forall({required_headers}, name -> size(names) - size(array_remove(names, name)) = 1)"
        )
        .selectExpr(
            "file_name",
            "size(names) AS field_count",
            f"transform({required_headers}, name -> int(array_position(names, name)) - 1) AS positions",
        )
    )


def split_fields(options: CsvOptions) -> str:
    """Build SQL that splits ``raw_line`` into fields, preserving quotes.

    The expression is null if the line has invalid quoting or an unexpected line break.
    """
    delimiter = re.escape(options.delimiter)
    field_pattern = _field_pattern(options)
    line_pattern = text_literal(
        rf"\A(?:{field_pattern})(?:{delimiter}(?:{field_pattern}))*+\z"
    )
    terminated_line = f"concat(raw_line, {text_literal(options.delimiter)})"
    has_no_quotes = f"NOT contains(raw_line, {text_literal(options.quote)})"
    reject_line_breaks = has_no_quotes if options.quoted_line_breaks else "true"
    return rf"""CASE
        WHEN {reject_line_breaks} AND (contains(raw_line, '\n') OR contains(raw_line, '\r')) THEN NULL
        WHEN {has_no_quotes} THEN split(raw_line, {text_literal(delimiter)})
        WHEN raw_line RLIKE {line_pattern}
            THEN regexp_extract_all({terminated_line}, {text_literal(f"({field_pattern}){delimiter}")}, 1)
    END"""


def has_odd_quotes(options: CsvOptions) -> str:
    """Build a SQL predicate that checks whether ``raw_line`` contains an odd number of quotes."""
    quote = text_literal(options.quote)
    return f"contains(raw_line, {quote}) AND (length(raw_line) - length(replace(raw_line, {quote}))) % 2 = 1"


def opens_quote(options: CsvOptions) -> str:
    """Build a SQL predicate that checks whether ``raw_line`` is well formed up to an unterminated quoted field."""
    prefix_pattern = (
        f"(?:(?:{_field_pattern(options)}){re.escape(options.delimiter)})*+"
    )
    return f"raw_line RLIKE {text_literal(rf'\A{prefix_pattern}{_open_field_pattern(options)}\z')}"


def _open_field_pattern(options: CsvOptions) -> str:
    """Build a regex for a quoted field without its closing quote.

    Possessive quantifiers keep matching linear and avoid stack overflow, regardless of field length.
    """
    return "{0}[^{0}]*+(?:{0}{0}[^{0}]*+)*+".format(re.escape(options.quote))


def _field_pattern(options: CsvOptions) -> str:
    quote = re.escape(options.quote)
    return rf"{_open_field_pattern(options)}{quote}|[^{quote}{re.escape(options.delimiter)}\r\n]*+"


def _unquote(field: str, options: CsvOptions) -> str:
    content = f"substring({field}, 2, length({field}) - 2)"
    quote = text_literal(options.quote)
    return f"if(startswith({field}, {quote}), replace({content}, {text_literal(2 * options.quote)}, {quote}), {field})"


def _nullify_tokens(text: str, options: CsvOptions) -> str:
    if not options.null_tokens:
        return text
    return f"if(array_contains(array({', '.join(map(text_literal, options.null_tokens))}), {text}), NULL, {text})"


def _strict_cast(text: str, sql_type: str, options: CsvOptions) -> str:
    """Build SQL that casts a field to ``sql_type``, or yields null on a strict format mismatch or overflow."""
    if sql_type == "boolean":
        return f"CASE {text} WHEN 'True' THEN true WHEN 'False' THEN false END"
    if sql_type == "timestamp_ntz" and options.timestamp_format is not None:
        return parse_timestamp_sql(text, options.timestamp_format)
    if sql_type == "string":
        return text
    number_pattern = _PLAIN_NUMBER.format(mark=options.decimal_mark)
    pattern = {"bigint": _INTEGER, "timestamp_ntz": _ISO_TIMESTAMP}.get(
        sql_type, number_pattern
    )
    anchored_pattern = text_literal(rf"\A{pattern}\z")
    normalized_text = (
        text if options.decimal_mark == "." else f"replace({text}, ',', '.')"
    )
    value = f"try_cast({normalized_text} AS {sql_type})"
    if sql_type == "double":
        value = f"if(abs({value}) = double('inf'), NULL, {value})"
    return f"if({text} RLIKE {anchored_pattern}, {value}, NULL)"
