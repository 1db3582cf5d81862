"""Load the DuckDB reference queries that are stored alongside the jobs and define their output.

Each statement is a ``.sql`` file named after what it computes. A ``{{name}}`` placeholder expands
to another statement as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def list_statement_names() -> set[str]:
    return set(_load_sql_files())


def build_statement(name: str) -> str:
    """Recursively expand statement ``name`` into a single query over the source tables."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{build_statement(match[1])})",
        _load_sql_files()[name],
    )
