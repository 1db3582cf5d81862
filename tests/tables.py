"""Helpers for building source tables and DataFrames from inline test rows."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from samplelink.schemas import SOURCE_SCHEMAS


def write_tables(base_dir, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table. Columns missing from a row are null."""
    for name, rows in tables.items():
        path = Path(base_dir, f"{name}.parquet")
        path.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(rows, to_arrow_schema(SOURCE_SCHEMAS[name]))
        pq.write_table(table, path / f"part-{len(list(path.iterdir()))}.parquet")
    return str(base_dir)


def read_rows(base_dir, table: str) -> list[dict]:
    return pq.read_table(Path(base_dir, f"{table}.parquet")).to_pylist()


def make_df(spark, schema: str | StructType, rows):
    """Create a DataFrame from tuples or dicts, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )
