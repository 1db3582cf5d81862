"""Apply each grammar to all seasons, not only those it was written for."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, size, when

from samplelink.functions.clock import format_time, parse_time_lenient, is_valid_time
from samplelink.functions.grammar import UnmarkedGrammar, MarkedGrammar
from samplelink.operators.extraction import parse_notes
from samplelink.sources.tables import Source, read_table
from samplelink.study import BARE_PERIOD, MARKED_PERIOD


def extract_bare_vials(
    spark: SparkSession,
    source: Source,
    *,
    grammar: UnmarkedGrammar = BARE_PERIOD.grammar
) -> DataFrame:
    """Extract unmarked labels such as ``P1234`` from the comments of any season.

    ``id_count`` counts all of a capture's labels, which shows where a third label is dropped.
    """
    comments = col("comments")
    captures_with_notes = read_table(spark, source, "captures").filter(
        grammar.has_note(comments)
    )
    id_count = size(grammar.labels(comments)).alias("id_count")
    return parse_notes(captures_with_notes, grammar).select(
        "capture_id", id_count, "first_id", "second_id", "sample_time"
    )


def extract_marked_vials(
    spark: SparkSession,
    source: Source,
    *,
    grammar: MarkedGrammar = MARKED_PERIOD.grammar
) -> DataFrame:
    """Find marked labels and times such as ``PV H1234 PT 9:30`` in the comments of any season.

    ``time_source`` is ``marker`` if the time had a marker word of its own, and ``after_id`` if it
    merely followed the label, which is less certain.
    """
    notes = parse_notes(read_table(spark, source, "captures"), grammar)
    has_time_marker = grammar.marked_time_text(col("comments")).isNotNull()
    time_source = when(has_time_marker, "marker").when(
        isnotnull("time_text"), "after_id"
    )
    return notes.filter("first_id IS NOT NULL OR time_text IS NOT NULL").select(
        "capture_id",
        "first_id",
        "second_id",
        time_source.alias("time_source"),
        "sample_time",
    )


def normalize_clock(spark: SparkSession, source: Source) -> DataFrame:
    """Normalize the hand-written 2012 times to one format and flag whether each is a valid time."""
    captures = read_table(spark, source, "captures_2012")
    parsed = captures.withColumn("hhmm", parse_time_lenient("raw_time"))
    return parsed.select(
        "capture_id",
        "raw_time",
        format_time(parsed.hhmm).alias("clock_text"),
        is_valid_time(parsed.hhmm).alias("is_time_of_day"),
    )
