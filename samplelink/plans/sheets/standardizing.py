"""Standardize the lab's sheet layouts into a single table of samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from samplelink.functions.coordinates import grid_coordinate
from samplelink.operators.stacking import stack
from samplelink.schemas import FULL_SHEET_SCHEMA, SAMPLE_COLUMNS
from samplelink.sources.tables import Source, read_table
from samplelink.study import DETAILED_LAYOUTS, LAYOUTS, SheetLayout


def standardize_sheet(sheet: DataFrame, layout: SheetLayout) -> DataFrame:
    """Align a sheet with the full schema and add ``layout``, ``sample_time`` and ``is_due``.

    ``locx`` is converted to the database format; the original value is kept in ``raw_locx``.
    """
    missing_columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in FULL_SHEET_SCHEMA
        if field.name not in sheet.columns
    ]
    derived_columns = {
        "layout": lit(layout.name),
        "is_due": layout.is_due(),
        "sample_time": layout.sample_time(),
        "raw_locx": col("locx"),
    }
    if "locx" in sheet.columns:
        derived_columns["locx"] = grid_coordinate("locx")
    return sheet.selectExpr("*", *missing_columns).withColumns(derived_columns)


def read_sheets(
    spark: SparkSession, source: Source, layouts: Sequence[SheetLayout]
) -> DataFrame:
    """Read, standardize and union the sheets of the given layouts."""
    return stack(
        standardize_sheet(read_table(spark, source, layout.table), layout)
        for layout in layouts
    )


def samples_standardized(
    spark: SparkSession, source: Source, *, layouts: Sequence[SheetLayout] = LAYOUTS
) -> DataFrame:
    """Union the sheet rows that are eligible for linking into one table.

    Only the time and the X coordinate are normalized. All other text is left unchanged, because
    linking compares it exactly. Duplicate rows are kept.
    """
    return (
        read_sheets(spark, source, layouts).filter("is_due").selectExpr(*SAMPLE_COLUMNS)
    )


def parse_sheet_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sheet row's raw time and its parsed ``HHMM`` value, or null if unparseable."""
    sheets = read_sheets(spark, source, LAYOUTS)
    return sheets.select("layout", "sample_id", "raw_time", "sample_time")


def normalize_coordinates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sheet row's X coordinate, both raw and in the database's one-decimal format."""
    sheets = read_sheets(spark, source, DETAILED_LAYOUTS)
    return sheets.select("layout", "sample_id", "raw_locx", "locx")
