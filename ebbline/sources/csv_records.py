"""Reassemble multiline CSV records without whole-file reads.

Only the first and last lines of a multiline record have an odd number of quotes. Each such line is paired with
the next one, and the range is merged if it forms a well-formed record. Unlike a running quote count, this
prevents a stray quote from corrupting the rest of the file.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.sql import with_sql_columns, aliased_columns
from ebbline.plans.materialize import materialize
from ebbline.plans.ordered import running_totals
from ebbline.plans.sizing import broadcast_if_small
from ebbline.schemas import LINE_COLUMNS
from ebbline.sources.csv_lines import CsvOptions, opens_quote, split_fields

_LINE_KEYS = ["file_no", "line_no"]


def strip_trailing_cr(lines: DataFrame) -> DataFrame:
    """Remove the trailing CR left when CRLF-terminated lines are split on LF."""
    without_last_byte = (
        "string(substring(binary(raw_line), 1, octet_length(raw_line) - 1))"
    )
    return with_sql_columns(
        lines,
        {"raw_line": rf"if(endswith(raw_line, '\r'), {without_last_byte}, raw_line)"},
    )


def merge_multiline_records(
    lines: DataFrame, odd_quote_lines: DataFrame, options: CsvOptions
) -> DataFrame:
    """Merge numbered lines, split on LF only, into records identified by their first line number.

    ``odd_quote_lines`` is the subset of ``lines`` that matches ``has_odd_quotes``.
    """
    lines = lines.select("file_name", *_LINE_KEYS, "raw_line", "undecodable")
    boundaries = odd_quote_lines.withColumn("place", F.col("line_no").cast("double"))
    spans = running_totals(
        boundaries, ["file_no"], "place", {"opens": f"count_if({opens_quote(options)})"}
    ).filter(f"opens > 0 AND following.place - place < {options.max_record_lines}")
    span_line_keys = spans.selectExpr(
        "file_no",
        "bigint(place) AS start",
        "explode(sequence(bigint(place), bigint(following.place))) AS line_no",
    )
    aggregations = {
        "raw_line": r"array_join(sort_array(collect_list(struct(line_no, raw_line))).raw_line, '\n')",
        "undecodable": "bool_or(undecodable)",
        "end": "max(line_no)",
    }
    span_lines = lines.join(broadcast_if_small(span_line_keys), _LINE_KEYS)
    candidates = span_lines.groupBy("file_name", "file_no", "start").agg(
        *aliased_columns(aggregations)
    )
    valid_candidates = strip_trailing_cr(candidates).filter(
        f"size({split_fields(options)}) >= {len(LINE_COLUMNS)}"
    )
    records = materialize(_drop_overlapping_records(materialize(valid_candidates)))

    merged_line_keys = records.selectExpr(
        "file_no", "explode(sequence(start, end)) AS line_no"
    )
    unmerged_lines = strip_trailing_cr(
        lines.join(broadcast_if_small(merged_line_keys), _LINE_KEYS, "left_anti")
    )
    return unmerged_lines.unionByName(
        records.drop("end").withColumnRenamed("start", "line_no")
    ).drop("file_no")


def _drop_overlapping_records(records: DataFrame) -> DataFrame:
    """Drop every second record in each chain of overlapping candidates.

    In rare cases, the lines from the end of one record to the start of the next also parse as a record.
    """
    end_keys = records.selectExpr("file_name", "end AS start")
    overlaps = records.join(end_keys, ["file_name", "start"], "left_semi").select(
        "file_name", "start", "end"
    )
    file_window = "OVER (PARTITION BY file_name ORDER BY start)"
    overlaps = with_sql_columns(
        overlaps, {"chain": f"if(start = lag(end) {file_window}, NULL, start)"}
    )
    overlaps = with_sql_columns(overlaps, {"chain": f"max(chain) {file_window}"})
    overlaps = with_sql_columns(
        overlaps,
        {"link": "row_number() OVER (PARTITION BY file_name, chain ORDER BY start)"},
    )
    return records.join(
        overlaps.filter("link % 2 = 1"), ["file_name", "start"], "left_anti"
    )
