"""Republish the final vial table after capture corrections and manual link reviews."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from samplelink.operators.changes import (
    apply_edits,
    diff_row_counts,
    get_latest_edits,
    get_edited_versions,
    split_by_capture_ids,
    filter_valid_edits,
)
from samplelink.operators.cleaning import backfill_times, split_id_lists
from samplelink.operators.deduplication import deduplicate
from samplelink.operators.extraction import extract_comment_vials
from samplelink.operators.keys import prefilter
from samplelink.operators.linkage import Linker
from samplelink.plans.links.deciding import prepare_linking
from samplelink.plans.links.verdicts import apply_verdicts, read_verdicts
from samplelink.plans.sheets.standardizing import samples_standardized
from samplelink.plans.vials import outputs
from samplelink.plans.vials.extracting import vials_2012
from samplelink.plans.vials.finishing import build_deduplicated_vials
from samplelink.plans.vials.linking import union_vials, build_linked_vials
from samplelink.sources.tables import Source, pinned, read_table
from samplelink.study import (
    DETAILED_LAYOUTS,
    DEFAULT_STUDY,
    StudyConfig,
    get_rules_by_layout,
)
from samplelink.workspace import (
    checkpoint_to_table,
    resolve_output_dir,
    run_concurrently,
    overwrite_table,
)

# The decision columns needed to apply verdicts and build vials.
_LINK_COLUMNS = (
    "layout",
    "sample_id",
    "sample_date",
    "capture_id",
    "subject_id",
    "vial_id",
    "sample_time",
    "comments",
)


def republish_corrected_vials(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    input_dir: str | None = None,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Publish the final vial table with all edits and verdicts applied, and return the changes.

    The corrected captures replace the originals in all four stages, and samples of the detailed
    layouts are linked to the capture that ``apply_link_reviews`` assigns. The change set contains
    every record whose row count differs between the old and new tables, including records of
    unedited captures whose vial gained or lost a conflict. It is stored as ``final_changes``.

    With ``input_dir``, which may equal ``output_dir``, the old table is read from that directory.
    Otherwise it is recomputed from the uncorrected source, and the new table reuses the links that
    no edit can affect. Non-unique links do not fail the job.
    """
    output_path, source = resolve_output_dir(spark, output_dir), pinned(source)
    columns = outputs.FINAL_OUTPUT.schema.names
    old_links = None
    if not input_dir:
        linker, samples = prepare_linking(spark, source, study.layouts)
        old_links = linker.decide(samples)

    def get_old_vials() -> DataFrame:
        if input_dir:
            return outputs.FINAL_OUTPUT.read(spark, input_dir)
        lenient_study = replace(study, strict=False)
        return backfill_times(
            build_deduplicated_vials(spark, source, lenient_study, decisions=old_links)
        )[columns]

    def build_new_vials() -> DataFrame:
        combined_vials = checkpoint_to_table(
            _rebuild_corrected_vials(spark, source, study, old_links)
        )
        return checkpoint_to_table(
            backfill_times(deduplicate(combined_vials, study.conflict_on))[columns]
        )

    old_vials, new_vials = run_concurrently(spark, get_old_vials, build_new_vials)
    # Write the change set first, since publishing may overwrite the old table.
    changes = overwrite_table(
        diff_row_counts(old_vials, new_vials), f"{output_path}/final_changes"
    )
    outputs.FINAL_OUTPUT.write(new_vials, output_path)
    return changes


def _rebuild_corrected_vials(
    spark: SparkSession, source: Source, study: StudyConfig, old_links: DataFrame | None
) -> DataFrame:
    """Recompute the output of stages 1 and 2 from the corrected captures and reviewed links."""
    edits = filter_valid_edits(read_table(spark, source, "capture_edits"))
    verdicts = checkpoint_to_table(read_verdicts(spark, source))
    # Edits and approvals both reference captures by id, so a single scan serves both.
    referenced_ids = edits.select("capture_id").union(
        verdicts.filter("verdict").select("capture_id")
    )
    originals, unreferenced_captures = split_by_capture_ids(
        read_table(spark, source, "captures"), referenced_ids
    )
    corrected_captures = checkpoint_to_table(
        apply_edits(originals, get_latest_edits(edits))
    )
    captures = unreferenced_captures.union(corrected_captures)
    comment_vials = extract_comment_vials(captures, study.comment_periods)
    database_vials = comment_vials.union(
        vials_2012(spark, source, years=study.column_years)
    )

    linker = Linker(captures, get_rules_by_layout(study.layouts))
    samples = samples_standardized(spark, source, layouts=study.layouts)
    if old_links is None:
        decisions = linker.decide(samples)
    else:
        edited_versions = get_edited_versions(
            prefilter(originals, edits, ["capture_id"]), edits
        )
        revised_decisions = linker.revise(samples, old_links, edited_versions)
        decisions = checkpoint_to_table(revised_decisions.select(*_LINK_COLUMNS))
    reviewed_layout_names = [layout.name for layout in DETAILED_LAYOUTS]
    is_reviewed_layout = col("layout").isin(reviewed_layout_names)
    reviewed_decisions = apply_verdicts(
        decisions.filter(is_reviewed_layout), verdicts, corrected_captures
    )
    # A layout that borrows comments scans its links twice, so pass each branch only its own layouts.
    detailed_layouts = [
        layout for layout in study.layouts if layout.name in reviewed_layout_names
    ]
    early_layouts = [
        layout for layout in study.layouts if layout.name not in reviewed_layout_names
    ]
    linked_vials = build_linked_vials(
        linker, decisions.filter(~is_reviewed_layout), early_layouts
    ).union(build_linked_vials(linker, reviewed_decisions, detailed_layouts))
    return union_vials(database_vials, split_id_lists(linked_vials, study.placeholder))
