"""Reference DuckDB SQL for the named queries, written independently to test the Spark code.

Each package keeps its statements in its ``sql`` folder, one file per result. The directive
``-- uses: a, b`` declares dependencies on other results, and ``-- uses: a AS b`` substitutes ``a``
for the table ``b``.
"""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def find_statements(*extra_roots: Path) -> dict[str, str]:
    """Return the SQL text of every statement, keyed by name."""
    roots = (Path(__file__).parent, *extra_roots)
    paths = (path for root in roots for path in sorted(root.glob("*/sql/*.sql")))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _parse_dependencies(sql: str) -> Iterable[str]:
    lines = (
        line.removeprefix(_USES_DIRECTIVE)
        for line in sql.splitlines()
        if line.startswith(_USES_DIRECTIVE)
    )
    return (entry.strip() for line in lines for entry in line.split(","))


def standalone_sql(name: str, statements: dict[str, str]) -> str:
    """Return the named statement with its dependencies as CTEs, so it needs only input tables."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for dependency in _parse_dependencies(sql):
            source, _, alias = dependency.partition(" AS ")
            collect_dependencies(statements[source])
            ctes.setdefault(alias or source, statements[source])

    collect_dependencies(statements[name])
    if not ctes:
        return statements[name]
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{statements[name]})"
