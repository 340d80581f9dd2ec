"""Reference DuckDB SQL that the tests use to verify query results.

The statements implement each rule directly (``BETWEEN``, ``lag``, a recursive calendar), without the
rewrites that make the Spark plans scale. A ``-- uses: a, b`` header on the first line declares the files that a
statement reads as tables. ``a=b`` substitutes the result of file ``b`` for ``a`` in all subsequent references.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_PREFIX = "-- uses:"


def has_statement(name: str) -> bool:
    """Return whether a SQL file exists for the given name."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build the named statement with its dependencies as CTEs, ready to run against views of the input tables."""
    dependencies, body = _read(name)
    ctes: dict[str, str] = {}
    _resolve_dependencies(dependencies, ctes)
    if not ctes:
        return body
    definitions = ",\n".join(
        f"{cte_name} AS (\n{cte_sql}\n)" for cte_name, cte_sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{body}\n)"


def _resolve_dependencies(dependencies: list[str], ctes: dict[str, str]) -> None:
    for dependency in dependencies:
        cte_name, _, override = dependency.partition("=")
        if cte_name in ctes:
            continue
        if override:
            ctes[cte_name] = build_statement(override)
        else:
            transitive_dependencies, body = _read(cte_name)
            _resolve_dependencies(transitive_dependencies, ctes)
            ctes[cte_name] = body


def _read(name: str) -> tuple[list[str], str]:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()
    if not sql.startswith(_USES_PREFIX):
        return [], sql
    header, body = sql.split("\n", 1)
    return [
        dependency.strip()
        for dependency in header.removeprefix(_USES_PREFIX).split(",")
    ], body
