"""Test helpers for comparing results as multisets of rows, ignoring order."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa

from samplelink.schemas import SOURCE_SCHEMAS
from samplelink.statements import build_statement


def to_multiset(rows) -> Counter:
    """Convert a DataFrame, Arrow table or tuples to a multiset, rounding floats to ten digits."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return tuple(value.values()) if isinstance(value, dict) else value


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = actual - expected
    missing = expected - actual
    assert not unexpected and not missing, (
        f"{unexpected.total()} surplus rows like {list(unexpected)[:3]}, "
        f"{missing.total()} missing rows like {list(missing)[:3]}"
    )


def run_sql(sql: str, data_dir, tables=SOURCE_SCHEMAS) -> pa.Table:
    """Run ``sql`` in DuckDB, registering a view for each of ``tables`` found in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in tables:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                file_glob = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(file_glob)).create_view(table)
        return pa.table(conn.sql(sql))


def assert_matches_statement(result, statement_name: str, data_dir) -> None:
    """Assert that ``result`` has the same schema and rows as the named reference SQL statement."""
    actual = result.toArrow() if hasattr(result, "toArrow") else result
    expected = run_sql(build_statement(statement_name), data_dir)
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert_same_rows(actual, expected)
