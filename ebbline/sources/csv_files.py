"""Read and write CSV export files.

An export is a single file or a directory of parts (``part=<n>/<file>``) that each start with the header.
Large files are read in splits, so no export is bottlenecked on a single task.
"""

import logging

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from ebbline.functions.sql import with_sql_columns, aliased_columns, text_literal
from ebbline.plans.materialize import materialize
from ebbline.plans.sizing import broadcast_if_small
from ebbline.sources.csv_lines import (
    DEFAULT_CSV_OPTIONS,
    CsvOptions,
    has_odd_quotes,
    parse_lines,
)
from ebbline.sources.csv_records import merge_multiline_records, strip_trailing_cr
from ebbline.sources.storage import list_hidden_files, replace_folder

LINES_PER_PART = 100_000

# Options for reading files written by ``write_export_files``.
RESTORED_CSV_OPTIONS = CsvOptions(line_separator="\n")

# SQL expression for a parsed line's export path: its file name without any ``/part=<n>/<file>`` suffix.
EXPORT_PATH_SQL = "regexp_replace(file_name, '/part=-?[0-9]+/[^/]*$', '')"

_SPLIT_KEYS = ["file_name", "split_start"]


def scan_files(
    reader: DataFrameReader | DataStreamReader, location: str, options: CsvOptions
) -> DataFrame:
    """Read all files at a location as text lines (batch or streaming), with the metadata needed to number them."""
    if separator := "\n" if options.quoted_line_breaks else options.line_separator:
        reader = reader.option("lineSep", separator)
    columns = {
        "file_name": "_metadata.file_path",
        "split_start": "_metadata.file_block_start",
        **_decode_exprs(options),
    }
    return (
        reader.option("recursiveFileLookup", True)
        .text(str(location))
        .select(*aliased_columns(columns))
    )


def unread_files(spark: SparkSession, location: str) -> list[str]:
    """Log and return the files that Spark skips because their names start with an underscore or a dot."""
    hidden_files = list_hidden_files(spark, location)
    if hidden_files:
        logging.getLogger(__name__).warning(
            "Not read, as their names start with _ or a dot: %s",
            ", ".join(hidden_files),
        )
    return hidden_files


def parse_files(
    text: DataFrame, options: CsvOptions = DEFAULT_CSV_OPTIONS
) -> DataFrame:
    """Parse the output of ``scan_files`` using each file's own header, and assign line numbers.

    The result has the same columns as ``parse_exports`` and is cheap to read repeatedly. ``file_name`` is a URI.
    """
    # Within a split, these IDs are consecutive and in file order.
    indexed_lines = text.withColumn("row_id", F.monotonically_increasing_id())
    if options.quoted_line_breaks:
        lines = _with_line_numbers(materialize(indexed_lines))
        # Materialize separately, or Spark would validate every line as a header before filtering on line number.
        boundary_lines = materialize(
            lines.filter(f"line_no = 1 OR {has_odd_quotes(options)}")
        )
        records = merge_multiline_records(
            lines.filter("line_no != 1"), boundary_lines.filter("line_no != 1"), options
        )
        return materialize(
            parse_lines(
                records,
                strip_trailing_cr(boundary_lines.filter("line_no = 1")),
                options,
            )
        )
    headers = (
        indexed_lines.filter("split_start = 0")
        .groupBy("file_name")
        .agg(F.expr("min_by(raw_line, row_id) AS raw_line"))
    )
    return (
        _with_line_numbers(materialize(parse_lines(indexed_lines, headers, options)))
        .filter("line_no != 1")
        .drop("file_no")
    )


def read_export_files(
    spark: SparkSession, location: str, options: CsvOptions = DEFAULT_CSV_OPTIONS
) -> DataFrame:
    """Read and parse a CSV file, or every file in a directory.

    Raises:
        ValueError: If Spark would skip a hidden file. ``CsvDelivery`` instead reports it and reads the other files.
    """
    if hidden_files := list_hidden_files(spark, location):
        raise ValueError(
            f"Rename these files, as Spark skips names that start with _ or a dot: {', '.join(hidden_files)}"
        )
    return parse_files(scan_files(spark.read, location, options), options)


def _decode_exprs(options: CsvOptions) -> dict[str, str]:
    """Build SQL expressions that decode a line and flag undecodable bytes.

    Single-byte encodings are decoded as Latin-1, which accepts every byte, then differing characters are translated.
    """
    decoding_table = options.byte_table()
    if decoding_table is None:
        return {
            "raw_line": "make_valid_utf8(value)",
            "undecodable": "NOT is_valid_utf8(value)",
        }
    latin1_expr = "decode(binary(value), 'ISO-8859-1')"
    char_map = {
        chr(byte): character
        for byte, character in enumerate(decoding_table)
        if character != chr(byte)
    }
    translate_expr = f"translate({latin1_expr}, {text_literal(''.join(char_map))}, {text_literal(''.join(char_map.values()))})"
    decode_expr = f"if(octet_length({latin1_expr}) = octet_length(value), value, {translate_expr})"
    return {
        "raw_line": decode_expr,
        "undecodable": rf"contains({decode_expr}, '\uFFFD')",
    }


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` to materialized lines, using the line counts of earlier splits in the same file as offsets.

    Also adds ``file_no``, a compact join key that replaces the long file name.
    """
    splits = lines.groupBy(_SPLIT_KEYS).agg(
        *aliased_columns({"first_id": "min(row_id)", "lines": "count(*)"})
    )
    offset_expr = (
        "sum(lines) OVER (PARTITION BY file_name ORDER BY split_start) - lines"
    )
    file_no_expr = "min(first_id) OVER (PARTITION BY file_name) AS file_no"
    offsets = splits.selectExpr(
        *_SPLIT_KEYS, file_no_expr, f"{offset_expr} - first_id + 1 AS id_to_line_no"
    )
    numbered_lines = with_sql_columns(
        lines.join(broadcast_if_small(offsets), _SPLIT_KEYS),
        {"line_no": "row_id + id_to_line_no"},
    )
    return numbered_lines.drop("split_start", "row_id", "id_to_line_no")


def write_export_files(exports: DataFrame, folder: str) -> None:
    """Write archived exports (``file_name``, ``line_no``, ``raw_line``) as CSV text to a dedicated directory.

    When read back with ``RESTORED_CSV_OPTIONS``, every line has the same validation result as in the archive.
    To ensure this, a missing header is written as a blank line, an embedded line feed as a carriage return,
    and a byte order mark twice, since readers strip the first.
    """
    is_header = "line_no = 1"
    lines = with_sql_columns(exports, {"part": f"line_no DIV {LINES_PER_PART}"})
    agg_exprs = {
        "parts": "collect_set(part)",
        "header": f"max(raw_line) FILTER (WHERE {is_header})",
    }
    header_expr = r"regexp_replace(coalesce(header, ''), '^\uFEFF', '\uFEFF\uFEFF')"
    headers = (
        lines.groupBy("file_name")
        .agg(*aliased_columns(agg_exprs))
        .selectExpr("file_name", "explode(parts) AS part", f"{header_expr} AS raw_line")
    )
    writer = (
        headers.unionByName(lines.filter(f"NOT {is_header}"), allowMissingColumns=True)
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", F.asc_nulls_first("line_no"))
        .selectExpr("file_name", "part", r"replace(raw_line, '\n', '\r') AS value")
        .write.partitionBy("file_name", "part")
        .option("lineSep", RESTORED_CSV_OPTIONS.line_separator)
    )
    replace_folder(exports.sparkSession, folder, writer.text)
