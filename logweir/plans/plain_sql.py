"""DuckDB SQL equivalents of the named queries, used to validate results against a second engine.

A file in ``sql/`` may begin with ``-- uses: NAME, NAME`` to reference other files as CTEs.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def _parse_dependencies(statement: str) -> list[str]:
    header = re.match(r"-- uses: (.*)", statement)
    return header[1].split(", ") if header else []


def _resolve_dependencies(statement: str, resolved: dict[str, str]) -> dict[str, str]:
    """Return a statement's transitive dependencies as a name-to-SQL mapping in topological order."""
    for name in _parse_dependencies(statement):
        dependency_sql = (SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
        _resolve_dependencies(dependency_sql, resolved).setdefault(name, dependency_sql)
    return resolved


def build_sql(name: str, sql_dir: Path = SQL_FOLDER) -> str:
    """Build a single SQL statement with its dependencies as CTEs. It expects a view named after each table."""
    statement = (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{cte_name} AS (\n{cte_sql})"
        for cte_name, cte_sql in _resolve_dependencies(statement, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement
