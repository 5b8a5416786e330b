"""Brute-force DuckDB reference queries that the tests compare job results against.

Each job's statement is in the ``sql`` directory next to its code. It can reference the input datasets and the
relations in ``plans/sql/shared`` by name.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def _read_sql_files(pattern: str) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in sorted(_PACKAGE_DIR.glob(pattern))
    }


def load_job_statements() -> dict[str, str]:
    return _read_sql_files("*/sql/*.sql")


def resolve_shared_relations(statement: str) -> dict[str, str]:
    """Return the shared relations that a statement depends on, in dependency order."""
    available = _read_sql_files("plans/sql/shared/*.sql")
    resolved = {}

    def visit(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in available and name not in resolved:
                visit(available[name])
                resolved[name] = available[name]

    visit(statement)
    return resolved


def build_standalone_statements() -> dict[str, str]:
    """Return each job's statement with its shared relations as CTEs, so it depends only on the input datasets."""
    statements = {}
    for name, statement in load_job_statements().items():
        ctes = [
            f"{relation} AS MATERIALIZED (\n{body}\n)"
            for relation, body in resolve_shared_relations(statement).items()
        ]
        statements[name] = (
            f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement}\n)"
            if ctes
            else statement
        )
    return statements
