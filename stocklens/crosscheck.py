"""Reference SQL queries for validating job results in DuckDB.

Each ``.sql`` file is stored next to its job and references the input tables by name. A
``-- uses: a, b`` directive also exposes the results of ``a.sql`` and ``b.sql`` as tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_statement_names() -> list[str]:
    return sorted(_SQL_FILES)


def build_sql(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    statements: dict[str, str] = {}
    for dependencies in _USES_PATTERN.findall(sql):
        for dependency in dependencies.split(", "):
            statements |= _resolve_dependencies(dependency)
    return statements | {name: sql}
