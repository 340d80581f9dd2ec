"""Assertion helpers for comparing DataFrames with each other and with DuckDB query results."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ebbline.queries import sql

_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "double[]": "array<double>",
}


def connect_duckdb(data_dir: Path):
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: Path) -> None:
    """Assert that ``result`` has the same columns, types and rows as the named SQL query run in DuckDB."""
    connection = connect_duckdb(data_dir)
    statement = sql.build_statement(query_name)
    columns = [
        (row[0], row[1].lower())
        for row in connection.execute(f"DESCRIBE {statement}").fetchall()
    ]
    assert result.dtypes == [
        (column, _SPARK_TYPES.get(dtype, dtype)) for column, dtype in columns
    ]
    assert_same_rows(result, connection.execute(statement).fetchall())


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two DataFrames or lists have the same rows in any order, comparing floats within ``tolerance``."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(table) -> list[tuple]:
    rows = [
        tuple(row)
        for row in (table.collect() if isinstance(table, DataFrame) else table)
    ]
    return sorted(
        rows,
        key=lambda row: (
            [repr(v) for v in row if not isinstance(v, (float, list))],
            _float_sort_key(row),
        ),
    )


def _float_sort_key(value) -> str:
    if isinstance(value, (list, tuple)):
        return ",".join(map(_float_sort_key, value))
    return repr(round(value, 6) + 0.0) if isinstance(value, float) else ""


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
