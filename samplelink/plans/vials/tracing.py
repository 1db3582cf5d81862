"""Trace the lineage of flagged vials back to their source records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from samplelink.operators.cleaning import split_id_lists
from samplelink.operators.deduplication import deduplicate
from samplelink.operators.extraction import extract_comment_vials
from samplelink.operators.linkage import Linker
from samplelink.operators.stacking import stack
from samplelink.plans.sheets.standardizing import read_sheets
from samplelink.plans.vials.extracting import vials_2012
from samplelink.plans.vials.linking import build_linked_vials
from samplelink.sources.tables import Source, pinned, read_table
from samplelink.study import DEFAULT_STUDY, StudyConfig, get_rules_by_layout
from samplelink.workspace import checkpoint

LINEAGE_COLUMNS = ("source_table", "source_file", "source_row", "match_rule")


def vial_conflict_origins(
    spark: SparkSession, source: Source, *, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Return each record of a conflicting vial ID with its source table, file and row.

    The final table only flags conflicts; resolving them requires reviewing the original entries.
    ``match_rule`` indicates how reliable a sheet row's link is. Records without an ID are excluded.
    """
    source = pinned(source, study.years)
    captures = read_table(spark, source, "captures")
    linker = Linker(captures, get_rules_by_layout(study.layouts))
    samples = read_sheets(spark, source, study.layouts).filter("is_due")
    decisions = linker.decide(samples).withColumn(
        "source_table", expr("'sheet_' || layout")
    )
    comment_vials = extract_comment_vials(captures, study.comment_periods)
    column_vials = vials_2012(spark, source, years=study.column_years)
    vial_dfs = [
        comment_vials.withColumn("source_table", lit("captures")),
        column_vials.withColumn("source_table", lit("captures_2012")),
        split_id_lists(
            build_linked_vials(linker, decisions, study.layouts, LINEAGE_COLUMNS),
            study.placeholder,
        ),
    ]
    flagged = deduplicate(checkpoint(stack(vial_dfs)), study.conflict_on)
    return flagged.filter("problem_duplicate AND vial_id IS NOT NULL").drop(
        "problem_duplicate"
    )
