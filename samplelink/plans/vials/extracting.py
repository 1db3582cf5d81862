"""Stage 1: extract the vials recorded in the database."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from samplelink.functions.dates import YearRange
from samplelink.operators.extraction import (
    CommentPeriod,
    extract_column_vials,
    extract_comment_vials,
)
from samplelink.plans.vials import outputs
from samplelink.sources.tables import Source, pinned, read_table
from samplelink.study import (
    BARE_PERIOD,
    VIAL_COLUMN_YEARS,
    MARKED_PERIOD,
    DEFAULT_STUDY,
    StudyConfig,
)
from samplelink.workspace import resolve_output_dir


def build_database_vials(
    spark: SparkSession, source: Source, study: StudyConfig
) -> DataFrame:
    """Build the ``vials_database`` DataFrame without writing it."""
    comment_vials = extract_comment_vials(
        read_table(spark, source, "captures"), study.comment_periods
    )
    return comment_vials.union(vials_2012(spark, source, years=study.column_years))


def _extract_period_vials(
    spark: SparkSession, source: Source, period: CommentPeriod
) -> DataFrame:
    captures = read_table(spark, source, "captures", YearRange.spanning(period.years))
    return extract_comment_vials(captures, [period])


def vials_2008(
    spark: SparkSession, source: Source, *, period: CommentPeriod = BARE_PERIOD
) -> DataFrame:
    """Extract the 2008 vials from comments with bare labels such as ``P1234 0930``."""
    return _extract_period_vials(spark, source, period)


def vials_2012(
    spark: SparkSession, source: Source, *, years: Sequence[int] = VIAL_COLUMN_YEARS
) -> DataFrame:
    """Extract the 2012 vials from that season's vial and time columns, leaving ids unchanged."""
    captures = read_table(spark, source, "captures_2012", YearRange.spanning(years))
    return extract_column_vials(captures, years)


def vials_2014_2017(
    spark: SparkSession, source: Source, *, period: CommentPeriod = MARKED_PERIOD
) -> DataFrame:
    """Extract the vials of 2014 to 2017, when comments held notes like ``PV H1234 PT 9:30``."""
    return _extract_period_vials(spark, source, period)


def vials_database(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Stage 1: write the vials recorded in the database for all seasons.

    Captures without a subject and comments without a parseable label are kept; nothing is trimmed.
    """
    vials = build_database_vials(spark, pinned(source, study.years), study)
    outputs.DATABASE_OUTPUT.write(vials, resolve_output_dir(spark, output_dir))
    return vials
