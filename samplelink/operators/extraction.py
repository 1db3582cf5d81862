"""Extract vials from the database's capture tables. Nothing shuffles, so all steps support streaming."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, struct, when, year

from samplelink.functions.clock import parse_time_lenient
from samplelink.functions.dates import in_years
from samplelink.functions.grammar import Grammar
from samplelink.operators.stacking import stack
from samplelink.schemas import VIAL_COLUMNS


@dataclass(frozen=True)
class CommentPeriod:
    """Seasons in which vials were recorded in capture comments using the same ``grammar``."""

    years: tuple[int, ...]
    grammar: Grammar


def parse_notes(captures: DataFrame, grammar: Grammar) -> DataFrame:
    """Parse comments into ``first_id``, ``second_id``, ``time_text`` and ``sample_time`` columns."""
    comments = col("comments")
    parsed_columns = {
        "first_id": grammar.first_id(comments),
        "second_id": grammar.second_id(comments),
        "time_text": grammar.time_text(comments),
    }
    return captures.withColumns(parsed_columns).withColumn(
        "sample_time", parse_time_lenient("time_text")
    )


def parse_notes_by_season(periods: Iterable[CommentPeriod]) -> Column:
    """Parse each capture's comments with the grammar for its season, or return null if none applies.

    The result is a struct of ``has_note``, the ``first`` and ``second`` labels and the ``time``,
    with whitespace removed.
    """
    comments = col("comments")

    def parse_with_grammar(grammar: Grammar) -> Column:
        extractors = {
            "first": grammar.first_id,
            "second": grammar.second_id,
            "time": grammar.time_text,
        }
        fields = [
            regexp_replace(extractors[name](comments), r"\s", "").alias(name)
            for name in extractors
        ]
        return struct(grammar.has_note(comments).alias("has_note"), *fields)

    return coalesce(
        *(
            when(
                in_years("capture_date", period.years),
                parse_with_grammar(period.grammar),
            )
            for period in periods
        )
    )


def extract_comment_vials(
    captures: DataFrame, periods: Iterable[CommentPeriod]
) -> DataFrame:
    """Extract one vial per capture with a note in ``periods``, plus another for a second label.

    The first vial is kept even if its label cannot be parsed. Both vials use the note's time.
    """
    parsed_dfs = []
    for period in periods:
        period_captures = captures.filter(in_years("capture_date", period.years))
        captures_with_notes = period_captures.filter(
            period.grammar.has_note(col("comments"))
        )
        parsed_dfs.append(parse_notes(captures_with_notes, period.grammar))
    return (
        stack(parsed_dfs)
        .selectExpr(
            "*",
            "year(capture_date) AS year",
            "stack(2, 1, first_id, 2, second_id) AS (vial_number, vial_id)",
        )
        .filter("vial_number = 1 OR vial_id IS NOT NULL")
        .select(*VIAL_COLUMNS)
    )


def extract_column_vials(captures: DataFrame, years: Iterable[int]) -> DataFrame:
    """Extract one vial per capture in ``years`` that has a non-empty ``vial_id`` column."""
    derived_columns = {
        "year": year("capture_date"),
        "vial_number": lit(1),
        "sample_time": parse_time_lenient("raw_time"),
    }
    return (
        captures.filter(in_years("capture_date", years))
        .filter("vial_id != ''")
        .withColumns(derived_columns)
        .select(*VIAL_COLUMNS)
    )
