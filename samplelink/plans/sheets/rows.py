"""Row numbering and duplicate detection for the lab sheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from samplelink.operators.ordering import OrderedGroups
from samplelink.operators.stacking import stack
from samplelink.plans.sheets.standardizing import read_sheets
from samplelink.sources.tables import Source, read_table
from samplelink.study import EARLY_LAYOUTS, LAYOUTS

ORIGIN_COLUMNS = ("source_file", "source_row", "sample_id")


def sample_row_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Number each layout's samples in file order, so that they can be located in the sheets.

    The early layouts number every sheet row, which leaves gaps where a row is not eligible for
    linking. The later layouts number only the eligible rows.
    """
    is_early_layout = col("layout").isin([layout.name for layout in EARLY_LAYOUTS])
    rows_to_number = read_sheets(spark, source, LAYOUTS).filter(
        is_early_layout | col("is_due")
    )
    ordered_rows = OrderedGroups.of(
        rows_to_number.select("layout", "is_due", *ORIGIN_COLUMNS),
        ["layout"],
        ORIGIN_COLUMNS,
        max_group_rows=0,
    )
    numbered = ordered_rows.with_number("sample_row").rows.filter("is_due")
    return numbered.select(
        "layout", "sample_id", "source_file", "source_row", "sample_row"
    )


def sheet_distinct_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate sheet rows that differ only in ``ORIGIN_COLUMNS``, counting copies and files.

    Raw values are compared. Each duplicate group is identified by its lowest ``sample_id``.
    """
    sheets = stack(
        read_table(spark, source, layout.table).withColumn("layout", lit(layout.name))
        for layout in LAYOUTS
    )
    return (
        sheets.groupBy([name for name in sheets.columns if name not in ORIGIN_COLUMNS])
        .agg(
            F.min("sample_id").alias("sample_id"),
            count("*").alias("copy_count"),
            count_distinct("source_file").alias("file_count"),
        )
        .select("layout", "sample_id", "vial_id", "copy_count", "file_count")
    )
