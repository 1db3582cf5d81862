"""Extract and check the vial labels in the sheets, whether or not their rows can be linked."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, regexp_extract, upper

from samplelink.functions.text import ascii_upper, trim_blanks
from samplelink.operators.cleaning import PLACEHOLDER, split_id_lists
from samplelink.operators.stacking import stack
from samplelink.plans.sheets.standardizing import read_sheets
from samplelink.plans.vials.extracting import vials_2008, vials_2012
from samplelink.sources.tables import Source, read_table
from samplelink.study import BARE_PERIOD, VIAL_COLUMN_YEARS, LAYOUT_2009_2011, LAYOUTS

SERIES_LABEL_PATTERN = r"\A[ \t]*([A-Za-z]+)([0-9]{1,9})[ \t]*\z"

# Label numbers have at most nine digits, so a series has at most a million buckets.
LABEL_BUCKET_SIZE = 1_000


def split_vial_ids(
    spark: SparkSession, source: Source, *, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Explode the vial id lists of all sheets into one row per vial, dropping placeholders."""
    vials = split_id_lists(read_sheets(spark, source, LAYOUTS), placeholder)
    return vials.select("layout", "sample_id", "vial_number", "vial_id")


def vial_series_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps in the sheets' label numbers, which may indicate lost or unrecorded vials.

    A label's letter prefix is its series. The data may be skewed toward one series, so gaps are
    detected within fixed-size buckets of numbers and then between consecutive buckets.
    """
    label_numbers = (
        split_vial_ids(spark, source)
        .filter(col("vial_id").rlike(SERIES_LABEL_PATTERN))
        .select(
            upper(regexp_extract("vial_id", SERIES_LABEL_PATTERN, 1)).alias("series"),
            regexp_extract("vial_id", SERIES_LABEL_PATTERN, 2)
            .cast("bigint")
            .alias("number"),
        )
        .distinct()
        .withColumn("stretch", expr(f"number DIV {LABEL_BUCKET_SIZE}"))
    )
    bucket_window = Window.partitionBy("series", "stretch").orderBy("number")
    within_buckets = label_numbers.withColumn(
        "previous", lag("number").over(bucket_window)
    )
    series_window = Window.partitionBy("series").orderBy("stretch")
    between_buckets = label_numbers.groupBy("series", "stretch").agg(
        F.min("number").alias("number"),
        lag(F.max("number")).over(series_window).alias("previous"),
    )
    return (
        within_buckets.unionByName(between_buckets)
        .filter("number - previous > 1")
        .selectExpr(
            "series",
            "previous + 1 AS gap_start",
            "number - 1 AS gap_end",
            "number - previous - 1 AS missing_count",
        )
    )


def sheet_database_crosscheck(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the database's 2008 and 2012 vials with the lab sheet rows for those years.

    The linking jobs skip these sheet rows, which makes them an independent record. Ids are
    compared ignoring padding and case.
    """
    sheet = read_table(spark, source, LAYOUT_2009_2011.table)
    sheet_vials = split_id_lists(
        sheet.filter(col("sheet_year").isin(*BARE_PERIOD.years, *VIAL_COLUMN_YEARS))
    )
    database_vials = vials_2008(spark, source).union(vials_2012(spark, source))
    vial_dfs = [
        database_vials.selectExpr("year", "vial_id", "true AS in_database"),
        sheet_vials.selectExpr("sheet_year AS year", "vial_id", "false AS in_database"),
    ]
    status_sql = """
        CASE WHEN sheet_rows = 0 THEN 'database_only'
             WHEN database_rows = 0 THEN 'sheet_only'
             ELSE 'both' END
    """
    return (
        stack(vial_dfs)
        .withColumn("vial_id", ascii_upper(trim_blanks("vial_id")))
        .filter("vial_id != ''")
        .groupBy("year", "vial_id")
        .agg(
            expr("count_if(in_database) AS database_rows"),
            expr("count_if(NOT in_database) AS sheet_rows"),
        )
        .withColumn("status", expr(status_sql))
    )
