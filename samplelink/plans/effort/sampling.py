"""Reports on the final vial table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lit,
    unix_date,
    when,
    year,
)

from samplelink.functions.clock import hour_of_day
from samplelink.operators.cleaning import backfill_times
from samplelink.operators.keys import null_safe_join
from samplelink.operators.ordering import OrderedGroups
from samplelink.operators.stacking import stack
from samplelink.plans.vials.finishing import build_deduplicated_vials, get_usable_vials
from samplelink.sources.tables import Source, pinned, read_table
from samplelink.study import VIAL_COLUMN_YEARS
from samplelink.workspace import checkpoint


def vial_time_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the final vials by year, hour and whether their time was recorded or imputed.

    Missing and invalid times are grouped under hour -1.
    """
    time_origin_expr = """
        CASE WHEN sample_time IS NULL THEN 'missing'
             WHEN time_guessed THEN 'guessed'
             ELSE 'recorded' END AS time_origin
    """
    hour = coalesce(hour_of_day(col("sample_time")), lit(-1)).alias("clock_hour")
    vials = backfill_times(build_deduplicated_vials(spark, source))
    return vials.groupBy("year", expr(time_origin_expr), hour).agg(
        count("*").alias("vial_count")
    )


def sampling_effort_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Count the captures and animals with a usable vial, by grid and year with subtotals."""
    source = pinned(source)
    vial_counts = (
        get_usable_vials(spark, source)
        .groupBy("capture_id")
        .agg(count("*").alias("vials"))
    )
    season_counts = (
        read_table(spark, source, "captures")
        .join(vial_counts, "capture_id", "left")
        .groupBy("subject_id", "grid", year("capture_date").alias("year"))
        .agg(
            expr("count(*) AS captures"),
            expr("count(vials) AS sampled"),
            expr("sum(vials) AS vials"),
        )
    )
    expand_grains_expr = """
        stack(3, 'grid_year', grid, year,
                 'grid', grid, NULL,
                 'total', NULL, NULL) AS (grain, grid, year)
    """
    subject_totals = (
        season_counts.selectExpr(
            expand_grains_expr, "subject_id", "captures", "sampled", "vials"
        )
        .groupBy("grain", "grid", "year", "subject_id")
        .agg(*(F.sum(name).alias(name) for name in ("captures", "sampled", "vials")))
    )
    # Add a placeholder row so the total is reported even if there are no captures.
    return (
        stack([subject_totals, spark.sql("SELECT 'total' AS grain")])
        .groupBy("grain", "grid", "year")
        .agg(
            expr("coalesce(sum(captures), 0) AS capture_count"),
            expr("coalesce(sum(sampled), 0) AS sampled_captures"),
            expr("coalesce(sum(vials), 0) AS vial_count"),
            expr("count(subject_id) AS subject_count"),
            expr(
                "count_if(subject_id IS NOT NULL AND sampled > 0) AS sampled_subjects"
            ),
        )
    )


def subject_sampling_history(spark: SparkSession, source: Source) -> DataFrame:
    """Number each animal's usable vials by time and add the intervals, for repeated measures.

    Running counts and intervals are computed on one row per animal and day; only the ordering
    within a day needs vial-level rows.
    """
    source = pinned(source)
    capture_dates = stack(
        read_table(spark, source, table).selectExpr(
            "capture_id", "capture_date", f"'{table}' AS kept_in"
        )
        for table in ("captures", "captures_2012")
    )
    source_table = when(
        col("year").isin(*VIAL_COLUMN_YEARS), "captures_2012"
    ).otherwise("captures")
    vials = checkpoint(
        get_usable_vials(spark, source)
        .filter("subject_id IS NOT NULL")
        .withColumn("kept_in", source_table)
        .join(capture_dates, ["capture_id", "kept_in"])
        .select("vial_id", "subject_id", "capture_id", "capture_date", "sample_time")
    )
    day_key = ["subject_id", "capture_date"]
    subject_window = Window.partitionBy("subject_id").orderBy(unix_date("capture_date"))
    daily_stats = (
        vials.groupBy(*day_key)
        .count()
        .select(
            *day_key,
            (F.sum("count").over(subject_window) - col("count")).alias("earlier_vials"),
            lag("capture_date").over(subject_window).alias("previous_date"),
            F.sum("count")
            .over(subject_window.rangeBetween(-29, 0))
            .alias("vials_in_30_days"),
        )
    )
    ranked_within_day = OrderedGroups.of(
        vials, day_key, ["sample_time", "vial_id"]
    ).with_number("place")
    return null_safe_join(ranked_within_day.rows, daily_stats, day_key).selectExpr(
        *vials.columns,
        "int(earlier_vials + place) AS vial_sequence",
        "IF(place > 1, 0, datediff(capture_date, previous_date)) AS days_since_previous",
        "vials_in_30_days",
    )
