"""Diagnose unmatched samples and propose captures for them by fuzzy matching."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from samplelink.functions.dates import in_years
from samplelink.operators.diagnosis import diagnose_unmatched
from samplelink.operators.linkage import Linker, get_linkable_captures
from samplelink.operators.similarity import (
    SAMPLE_KEY,
    match_nearest_date,
    match_similar_comments,
    match_similar_tags,
)
from samplelink.operators.stacking import stack
from samplelink.plans.sheets.standardizing import read_sheets
from samplelink.sources.tables import Source, pinned, read_table
from samplelink.study import (
    FIELD_DAY_KEY,
    LAYOUT_2006,
    LAYOUTS,
    SheetLayout,
    get_rules_by_layout,
)
from samplelink.workspace import checkpoint

MAX_DAYS = 3
MAX_TAG_DISTANCE = 2
MIN_SIMILARITY = 0.5

DAY_AND_TAGS_KEY = (*FIELD_DAY_KEY, "tag_left", "tag_right")
SHEET_ROW_COLUMNS = (*SAMPLE_KEY, "source_file", "source_row", "vial_id")


def _load_unmatched_and_captures(
    spark: SparkSession, source: Source, layouts: Sequence[SheetLayout]
) -> tuple[DataFrame, DataFrame]:
    source = pinned(source)
    linker = Linker(read_table(spark, source, "captures"), get_rules_by_layout(layouts))
    columns = (*SHEET_ROW_COLUMNS, *DAY_AND_TAGS_KEY, "comments")
    samples = (
        read_sheets(spark, source, layouts).filter("is_due").select(*columns, "obs")
    )
    unmatched = (
        linker.stored_search(samples).filter("candidate_count = 0").select(*columns)
    )
    return checkpoint(unmatched), linker.captures


def _match_reworded_comments(
    unmatched: DataFrame, captures: DataFrame, min_similarity: float
) -> DataFrame:
    """Fuzzy-match comments for the 2006 layout, the only one with the comment in its join key."""
    samples = unmatched.filter(col("layout") == LAYOUT_2006.name)
    captures_2006 = get_linkable_captures(captures).filter(
        in_years("sample_date", LAYOUT_2006.rules.years)
    )
    return match_similar_comments(
        samples, captures_2006, DAY_AND_TAGS_KEY, min_similarity
    )


def unmatched_diagnosis(spark: SparkSession, source: Source) -> DataFrame:
    """Return the most likely reason why each unmatched sample has no capture.

    The sample itself may be invalid (``outside_period``, ``no_tags``). Otherwise the reason comes
    from the closest capture of any year that shares one of its tags: same grid and day
    (``no_subject``, ``other_details``, ``swapped_tags``), same day (``other_grid``) or same grid
    (``other_date``). If none applies, the reason is ``unknown_tags``.
    """
    unmatched, captures = _load_unmatched_and_captures(spark, source, LAYOUTS)
    return diagnose_unmatched(unmatched, captures, get_rules_by_layout(LAYOUTS)).select(
        *SAMPLE_KEY, "reason"
    )


def relink_nearest_date(
    spark: SparkSession, source: Source, *, max_days: int = MAX_DAYS
) -> DataFrame:
    """Propose a capture for unmatched samples whose date is off by up to ``max_days`` days."""
    unmatched, captures = _load_unmatched_and_captures(spark, source, LAYOUTS)
    return match_nearest_date(unmatched, get_linkable_captures(captures), max_days)


def relink_similar_tags(
    spark: SparkSession, source: Source, *, max_distance: int = MAX_TAG_DISTANCE
) -> DataFrame:
    """Propose a capture for unmatched samples whose tags were mistyped or swapped between ears.

    Ignores case and padding, and allows a total edit distance of ``max_distance`` over both tags.
    """
    unmatched, captures = _load_unmatched_and_captures(spark, source, LAYOUTS)
    return match_similar_tags(unmatched, get_linkable_captures(captures), max_distance)


def relink_similar_comments(
    spark: SparkSession, source: Source, *, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Propose a capture for unmatched 2006 samples whose comment was reworded in transcription.

    Grid, date and tags must still match exactly, and word overlap must reach ``min_similarity``.
    """
    unmatched, captures = _load_unmatched_and_captures(spark, source, [LAYOUT_2006])
    return _match_reworded_comments(unmatched, captures, min_similarity).drop("layout")


def repair_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """List each unmatched sample by file and row, with the reason and the most likely capture.

    Runs all three fuzzy matchers and picks the least severe error, in this order: a reworded
    comment, tags that differ only in case or ear, a shifted date, mistyped tags.
    ``is_disputed`` flags samples for which the matchers propose different captures.
    """
    unmatched, captures = _load_unmatched_and_captures(spark, source, LAYOUTS)
    comment_matches = _match_reworded_comments(unmatched, captures, MIN_SIMILARITY)
    tag_matches = match_similar_tags(
        unmatched, get_linkable_captures(captures), MAX_TAG_DISTANCE
    )
    date_matches = match_nearest_date(
        unmatched, get_linkable_captures(captures), MAX_DAYS
    )
    proposals = [
        comment_matches.selectExpr("*", "'comment' AS slip", "0 AS gravity"),
        tag_matches.selectExpr(
            "*", "'tags' AS slip", "IF(tag_distance = 0, 1, 3) AS gravity"
        ),
        date_matches.selectExpr("*", "'date' AS slip", "2 AS gravity"),
    ]
    best_proposals = (
        stack(proposals)
        .groupBy(*SAMPLE_KEY)
        .agg(
            expr("min_by(struct(slip, capture_id, subject_id), gravity) AS proposal"),
            expr("min(capture_id) != max(capture_id) AS is_disputed"),
        )
    )
    return (
        diagnose_unmatched(unmatched, captures, get_rules_by_layout(LAYOUTS))
        .join(checkpoint(best_proposals), list(SAMPLE_KEY), "left")
        .select(*SHEET_ROW_COLUMNS, "reason", "proposal.*", "is_disputed")
    )
