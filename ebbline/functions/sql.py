"""Helpers for building columns from named SQL expressions.

Long lists of metrics are written as SQL strings: they read as a table of definitions, and each costs one
JVM call, whereas the Column API costs several per operator.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An unescaped dollar sign could trigger variable substitution in the SQL parser.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Format text as an escaped SQL string literal."""
    return f"'{text.translate(_ESCAPES)}'"


def double_literal(number: float) -> str:
    """Format a finite number as a SQL double literal, without loss of precision."""
    return f"{float(number)!r}D"


def double_array(numbers: Iterable[float]) -> str:
    """Format finite numbers as a SQL array of doubles."""
    return f"array({', '.join(map(double_literal, numbers))})"


def name_at(names: Iterable[str], index_col: str) -> Column:
    """Look up a name by the zero-based index in ``index_col``."""
    return F.expr(f"array({', '.join(map(text_literal, names))})[{index_col}]")


def aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Return one aliased column per named SQL expression, for use in ``select`` and ``agg``."""
    return [F.expr(f"{sql} AS {quote(name)}") for name, sql in expressions.items()]


def with_sql_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns. Every expression is evaluated against the original input columns."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})
