"""Per-year coverage reports for the comment parsing grammars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    row_number,
    transform,
    upper,
    when,
    year,
)

from samplelink.operators.extraction import CommentPeriod, parse_notes_by_season
from samplelink.sources.tables import Source, read_table
from samplelink.study import BARE_PERIOD, MARKED_PERIOD, DEFAULT_STUDY

# Matches a token that looks like a vial label: one letter followed by three to five digits.
VIAL_LABEL_PATTERN = r"(?<![A-Za-z0-9])[A-Za-z][0-9]{3,5}(?![A-Za-z0-9])"


def extraction_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the captures each grammar parses per year, to help choose one for a skipped season.

    ``unread_count`` counts the notes that have a marker word but no parsable label.
    """
    comments = col("comments")
    marked_grammar = MARKED_PERIOD.grammar
    captures = read_table(spark, source, "captures").withColumn(
        "is_read", marked_grammar.first_id(comments).isNotNull()
    )
    return captures.groupBy(year("capture_date").alias("year")).agg(
        count("*").alias("capture_count"),
        count_if(comments != "").alias("commented_count"),
        count_if(BARE_PERIOD.grammar.has_note(comments)).alias("bare_count"),
        count_if(captures.is_read).alias("marked_count"),
        count(when(captures.is_read, marked_grammar.time_text(comments))).alias(
            "marked_timed_count"
        ),
        count_if(~captures.is_read & marked_grammar.has_note(comments)).alias(
            "unread_count"
        ),
    )


def comment_shapes(spark: SparkSession, source: Source, *, top: int = 20) -> DataFrame:
    """Rank the ``top`` most frequent vial note shapes per year and count how often each was parsed.

    A shape is the text from the marker word to the last digit, with every number replaced by 9:
    ``ok; PV H1234 PT 9:30am`` has the shape ``pv h9 pt 9:9``.
    """
    comments = col("comments")
    grammar = MARKED_PERIOD.grammar
    note = regexp_extract(lower(comments), rf"(?s)(?:{grammar.marker})(?:.*[0-9])?", 0)
    shape = regexp_replace(regexp_replace(note, "[0-9]+", "9"), r"[ \t\r\n]+", " ")
    rank_window = Window.partitionBy("year").orderBy(desc("capture_count"), "shape")
    return (
        read_table(spark, source, "captures")
        .filter(isnotnull("capture_date") & lower(comments).rlike(grammar.marker))
        .groupBy(year("capture_date").alias("year"), shape.alias("shape"))
        .agg(
            count("*").alias("capture_count"),
            count(grammar.first_id(comments)).alias("read_count"),
        )
        .withColumn("shape_rank", row_number().over(rank_window))
        .filter(col("shape_rank") <= top)
        .select("year", "shape_rank", "shape", "capture_count", "read_count")
    )


def missed_vial_mentions(
    spark: SparkSession,
    source: Source,
    *,
    periods: Sequence[CommentPeriod] = DEFAULT_STUDY.comment_periods,
) -> DataFrame:
    """List the labels in comments that were not extracted as vials, with the reason for each.

    The reason is ``other_year`` if no grammar covers that season, ``capture_skipped`` if the
    grammar found no note, and ``label_skipped`` if it parsed the note but not this label. The
    grammars and the label search run on the same row, so no join is needed.
    """
    comments = col("comments")
    mentions = transform(
        regexp_extract_all(comments, lit(VIAL_LABEL_PATTERN), 0), upper
    )
    reason_expr = """
        CASE WHEN read IS NULL THEN 'other_year'
             WHEN NOT read.has_note THEN 'capture_skipped'
             WHEN NOT (vial_label <=> read.first OR vial_label <=> read.second) THEN 'label_skipped'
        END AS reason
    """
    return (
        read_table(spark, source, "captures")
        .filter(comments.rlike(VIAL_LABEL_PATTERN))
        .withColumn("year", year("capture_date"))
        .withColumn("read", parse_notes_by_season(periods))
        .withColumn("vial_label", explode(array_distinct(mentions)))
        .selectExpr("capture_id", "vial_label", "year", reason_expr)
        .filter("reason IS NOT NULL")
    )
