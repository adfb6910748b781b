"""Reference DuckDB SQL for each table, written independently of the Spark code to verify it.

Each package keeps these statements in its ``sql`` directory, one file per result. A statement references
the raw tables and other results by name. The files in ``functions/sql`` are scalar macros with the
parameter ``$1``, which a statement calls like functions.
"""

import re
from functools import cache
from pathlib import Path

_PACKAGE = Path(__file__).parent
_SCALAR_CALL = re.compile(r"\b(read_\w+)\((\w+)\)")
_TABLE_READ = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in _PACKAGE.glob("*/sql/*.sql")
    }


def statement_names() -> set[str]:
    """Return the names that ``build_statement`` accepts."""
    return set(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained statement that computes the named result from the raw tables."""
    return expand_query(_load_sql_files()[name])


def expand_query(query: str) -> str:
    """Make a query self-contained by adding its dependencies as CTEs and inlining its scalar macros."""
    ctes = {**_collect_dependencies(query, {}), "answer": query}
    sql = "WITH " + ",\n".join(
        f"{name} AS MATERIALIZED (\n{body}\n)" for name, body in ctes.items()
    )
    while _SCALAR_CALL.search(sql):
        sql = _SCALAR_CALL.sub(
            lambda match: f"({_load_sql_files()[match[1]].replace('$1', match[2])})",
            sql,
        )
    return f"{sql}\nSELECT * FROM answer"


def _collect_dependencies(query: str, ctes: dict[str, str]) -> dict[str, str]:
    """Add a query's transitive dependencies to ``ctes`` in topological order."""
    for name in _TABLE_READ.findall(query):
        if name in _load_sql_files() and name not in ctes:
            _collect_dependencies(_load_sql_files()[name], ctes)
            ctes[name] = _load_sql_files()[name]
    return ctes
