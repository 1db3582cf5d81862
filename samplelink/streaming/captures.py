"""Streaming jobs that process newly entered captures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, datediff, isnull

from samplelink.operators.extraction import extract_comment_vials
from samplelink.sources.keyed_table import KeyedTable
from samplelink.sources.tables import Source
from samplelink.streaming.runner import append_to_table, stream_table, upsert_into_table
from samplelink.study import MARKED_PERIOD, DEFAULT_STUDY, StudyConfig
from samplelink.workspace import resolve_output_dir

WATERMARK_DELAY_DAYS = 7


def stream_vial_extraction(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Extract vials from the comments of new captures and append them to the output table."""
    captures_df = stream_table(spark, source, "captures", files_per_batch)
    vials_df = extract_comment_vials(captures_df, study.comment_periods)
    return append_to_table(
        vials_df, f"{resolve_output_dir(spark, output_dir)}/extracted_vials"
    )


def stream_daily_effort(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain counts of captures, vial notes and late entries per grid and capture date.

    A late-arriving capture updates the counts for its capture date, regardless of the delay.
    """
    is_late = datediff("entered_at", "capture_date") > WATERMARK_DELAY_DAYS
    group_keys = ["grid", "capture_date"]
    daily_counts_df = (
        stream_table(spark, source, "captures", files_per_batch)
        .filter("capture_date IS NOT NULL")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("capture_count"),
            count_if(MARKED_PERIOD.grammar.has_note(col("comments"))).alias(
                "vial_note_count"
            ),
            count_if(isnull("subject_id")).alias("no_subject_count"),
            count_if(is_late).alias("late_count"),
        )
    )
    table = KeyedTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/daily_effort", group_keys
    )
    return upsert_into_table(daily_counts_df, table)
