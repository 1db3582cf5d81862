"""Stage 2: link the vials recorded only in lab sheets to their captures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from samplelink.functions.dates import in_years
from samplelink.operators.cleaning import normalize_text, split_id_lists
from samplelink.operators.linkage import Linker
from samplelink.plans.links.deciding import check_uniqueness, prepare_linking
from samplelink.plans.vials import outputs
from samplelink.plans.vials.extracting import build_database_vials
from samplelink.schemas import VIAL_COLUMNS
from samplelink.sources.tables import Source, pinned
from samplelink.study import (
    DETAILED_LAYOUTS,
    LAYOUT_2006,
    LAYOUT_2007,
    LAYOUT_2009_2011,
    LAYOUT_2010,
    LAYOUTS,
    DEFAULT_STUDY,
    SheetLayout,
    StudyConfig,
)
from samplelink.workspace import (
    checkpoint,
    checkpoint_to_table,
    resolve_output_dir,
    run_concurrently,
)


def build_linked_vials(
    linker: Linker,
    decisions: DataFrame,
    layouts: Sequence[SheetLayout],
    lineage_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one vial row per linked sample, with ``lineage_columns`` first and the raw vial ID."""
    linked = decisions.filter("capture_id IS NOT NULL")
    for layout in layouts:
        if layout.borrows_comments:
            layout_captures = linker.captures.filter(
                in_years("capture_date", layout.rules.years)
            )
            layout_samples = linked.filter(col("layout") == layout.name).drop(
                "comments"
            )
            with_comments = layout_samples.join(
                layout_captures.select("capture_id", "comments"), "capture_id"
            )
            linked = linked.filter(col("layout") != layout.name).unionByName(
                with_comments
            )
    vials = linked.selectExpr("*", "year(sample_date) AS year", "1 AS vial_number")
    return vials.selectExpr(*lineage_columns, *VIAL_COLUMNS)


def build_lab_vials(
    linker: Linker, decisions: DataFrame, study: StudyConfig
) -> DataFrame:
    """Return the linked vials with placeholder IDs dropped and ID lists split."""
    return split_id_lists(
        build_linked_vials(linker, decisions, study.layouts), study.placeholder
    )


def filter_unmatched(search_results: DataFrame) -> DataFrame:
    return search_results.filter("candidate_count = 0")


def get_ambiguous_candidates(linker: Linker, decisions: DataFrame) -> DataFrame:
    """Return all candidates for the samples linked by the fallback rule."""
    return linker.candidates(decisions.filter("match_rule = 'fallback'"))


def union_vials(database_vials: DataFrame, external_vials: DataFrame) -> DataFrame:
    """Union database and external vials, normalizing the former to match a CSV round trip."""
    return normalize_text(database_vials).unionByName(external_vials)


def build_combined_vials(
    spark: SparkSession,
    source: Source,
    study: StudyConfig,
    output_dir: str | None = None,
    input_dir: str | None = None,
    decisions: DataFrame | None = None,
) -> DataFrame:
    """Build ``vials_combined`` without writing it. Strict mode reports to ``output_dir``.

    Pass ``decisions`` to reuse existing link decisions for the source's samples.
    """
    source = pinned(source, study.years)
    if input_dir:
        database_vials = outputs.DATABASE_OUTPUT.read(spark, input_dir)
    else:
        database_vials = build_database_vials(spark, source, study)
    linker, samples = prepare_linking(spark, source, study.layouts)
    if decisions is None:
        decisions = linker.decide(samples)
    if study.strict:
        check_uniqueness(
            linker, decisions, resolve_output_dir(spark, output_dir), strict=True
        )
    return union_vials(database_vials, build_lab_vials(linker, decisions, study))


def _link_layout_vials(
    spark: SparkSession, source: Source, layout: SheetLayout
) -> DataFrame:
    linker, samples = prepare_linking(spark, source, [layout])
    decisions = linker.decide(samples, used_once=not layout.borrows_comments)
    return build_linked_vials(linker, decisions, [layout], ["sample_id"])


def _link_and_validate_vials(
    spark: SparkSession,
    source: Source,
    layout: SheetLayout,
    output_dir: str | None,
    strict: bool,
) -> DataFrame:
    linker, samples = prepare_linking(spark, source, [layout])
    decisions = linker.decide(samples)
    check_uniqueness(linker, decisions, resolve_output_dir(spark, output_dir), strict)
    return build_linked_vials(linker, decisions, [layout], ["sample_id"])


def vials_2006(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Link the 2006 samples on grid, date, both tags and the copied comment.

    A sample matching multiple captures is reported and excluded, or fails the job if ``strict``.
    """
    return _link_and_validate_vials(spark, source, LAYOUT_2006, output_dir, strict)


def vials_2007(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Link the 2007 samples on grid, date and both tags, falling back to a single tag.

    If there are multiple candidates, those marked as only handled are dropped. A sample that is
    still ambiguous is reported and excluded, or fails the job if ``strict``. Comments are taken
    from the matched capture.
    """
    return _link_and_validate_vials(spark, source, LAYOUT_2007, output_dir, strict)


def vials_2009_2011(spark: SparkSession, source: Source) -> DataFrame:
    """Link 2009 and 2011 samples on grid, date, observer and both tags, falling back to one tag.

    Ties are broken by location, comment, weight and release notes, in that order. If a tie
    remains, the lowest capture ID is selected.
    """
    return _link_layout_vials(spark, source, LAYOUT_2009_2011)


def vials_2010(spark: SparkSession, source: Source) -> DataFrame:
    """Link the samples from all 2010 sheets, using the same rules as for 2009 and 2011."""
    return _link_layout_vials(spark, source, LAYOUT_2010)


def report_unmatched(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the samples with no candidate capture, as originally entered, for manual review."""
    linker, samples = prepare_linking(spark, source, LAYOUTS)
    report = filter_unmatched(linker.stored_search(samples)).selectExpr(
        *samples.columns
    )
    outputs.UNMATCHED_OUTPUT.write(report, resolve_output_dir(spark, output_dir))
    return report


def report_ambiguous(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write all candidates, including the selected one, for samples no tie-breaker resolved."""
    linker, samples = prepare_linking(spark, source, DETAILED_LAYOUTS)
    candidate_pairs = get_ambiguous_candidates(linker, linker.decide(samples))
    report = checkpoint(
        candidate_pairs.selectExpr(*outputs.AMBIGUOUS_OUTPUT.schema.names)
    )
    outputs.AMBIGUOUS_OUTPUT.write(report, resolve_output_dir(spark, output_dir))
    return report


def vials_external(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Stage 2: link all layouts, then write their vials and the reports on unresolved samples.

    Samples are linked once, and the vials and all reports derive from the same link decisions.
    The vials are checkpointed, so downstream use does not rescan the links or captures.
    """
    resolved_dir = resolve_output_dir(spark, output_dir)
    linker, samples = prepare_linking(spark, source, study.layouts)
    decisions = linker.decide(samples)
    # The violation and ambiguity reports both need unresolved samples' candidates; share one scan.
    unresolved_linker = linker.limited_to(
        decisions.filter("match_rule IN ('violation', 'fallback')")
    )
    check_uniqueness(unresolved_linker, decisions, resolved_dir, study.strict)
    vials = checkpoint_to_table(build_lab_vials(linker, decisions, study))
    run_concurrently(
        spark,
        lambda: outputs.UNMATCHED_OUTPUT.write(
            filter_unmatched(decisions), resolved_dir
        ),
        lambda: outputs.AMBIGUOUS_OUTPUT.write(
            get_ambiguous_candidates(unresolved_linker, decisions), resolved_dir
        ),
        lambda: outputs.EXTERNAL_OUTPUT.write(vials, resolved_dir),
    )
    return vials


def vials_combined(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    input_dir: str | None = None,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """End of stage 2: write the union of database and lab vials, including duplicates.

    If ``input_dir`` is set, read the database vials from the stage 1 output there.
    """
    vials = checkpoint(
        build_combined_vials(spark, source, study, output_dir, input_dir)
    )
    outputs.COMBINED_OUTPUT.write(vials, resolve_output_dir(spark, output_dir))
    return vials
