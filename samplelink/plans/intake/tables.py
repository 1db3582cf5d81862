"""Snapshot and profile the source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit, year

from samplelink.functions.dates import YearRange
from samplelink.functions.text import trim_blanks
from samplelink.operators.stacking import stack
from samplelink.schemas import (
    CAPTURE_COLUMNS,
    CAPTURES_BY_YEAR_SCHEMA,
    SOURCE_SCHEMAS,
    TEXT,
)
from samplelink.sources.tables import Source, read_table
from samplelink.study import LAYOUTS
from samplelink.workspace import resolve_output_dir

PROFILED_TABLES = ("captures", "captures_2012", *(layout.table for layout in LAYOUTS))


def capture_snapshot(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    first_year: int = 2006,
    only_year: int | None = None,
) -> DataFrame:
    """Snapshot the linkable captures from ``first_year`` onward to reduce load on the database.

    The table is partitioned by year and fully overwritten by default. With ``only_year``, only that
    year is read and its partition is overwritten, even if no rows remain. Returns the full stored
    table.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/capture_snapshot"
    years = YearRange(max(first_year, only_year or first_year), only_year)
    captures = (
        read_table(spark, source, "captures", years)
        .filter("subject_id IS NOT NULL")
        .selectExpr(*CAPTURE_COLUMNS)
    )
    if only_year is None:
        writer = captures.withColumn("capture_year", year("capture_date")).write
        writer.partitionBy("capture_year").option("partitionOverwriteMode", "static")
        writer.parquet(path, mode="overwrite")
    else:
        captures.write.parquet(f"{path}/capture_year={only_year}", mode="overwrite")
    return spark.read.schema(CAPTURES_BY_YEAR_SCHEMA).parquet(path)


def source_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each text column for nulls, blanks, padding and duplicates that break exact matching.

    ``distinct_count`` includes null as a value; ``top_count`` is the frequency of the most common
    non-null value.
    """
    text_columns = {
        table: [field.name for field in SOURCE_SCHEMAS[table] if field.dataType == TEXT]
        for table in PROFILED_TABLES
    }
    cells = stack(
        read_table(spark, source, table)
        .withColumn("table_name", lit(table))
        .unpivot("table_name", column_names, "column_name", "value")
        for table, column_names in text_columns.items()
    )
    value_counts = cells.groupBy("table_name", "column_name", "value").agg(
        count("*").alias("uses")
    )
    # Add a zero-count row per column so the columns of an empty table still appear in the result.
    placeholder_values = ", ".join(
        f"('{table}', '{name}', 0)"
        for table in text_columns
        for name in text_columns[table]
    )
    placeholder_rows = spark.sql(
        f"VALUES {placeholder_values} AS unused(table_name, column_name, uses)"
    )
    return (
        stack([value_counts, placeholder_rows])
        .withColumn("trimmed", trim_blanks("value"))
        .groupBy("table_name", "column_name")
        .agg(
            expr("sum(uses) AS row_count"),
            expr("sum(IF(value IS NULL, uses, 0)) AS null_count"),
            expr("sum(IF(trimmed = '', uses, 0)) AS blank_count"),
            expr(
                "sum(IF(trimmed != '' AND trimmed != value, uses, 0)) AS padded_count"
            ),
            expr("count_if(uses > 0) AS distinct_count"),
            expr("max(IF(value IS NULL, 0, uses)) AS top_count"),
        )
    )
