"""Registry of all jobs, exported under their CLI subcommand names."""

from samplelink.learning.collection_times import learned_time_imputation
from samplelink.learning.comment_spans import learned_comment_extraction
from samplelink.learning.link_scores import learned_link_scores
from samplelink.learning.match_weights import link_match_weights
from samplelink.plans.comments.coverage import (
    comment_shapes,
    extraction_coverage,
    missed_vial_mentions,
)
from samplelink.plans.comments.reading import (
    extract_bare_vials,
    extract_marked_vials,
    normalize_clock,
)
from samplelink.plans.corrections.refreshing import (
    captures_apply_edits,
    links_incremental_refresh,
    vials_incremental_refresh,
)
from samplelink.plans.corrections.republishing import republish_corrected_vials
from samplelink.plans.effort.estimates import (
    approx_subject_counts,
    approx_weight_quantiles,
)
from samplelink.plans.effort.sampling import (
    sampling_effort_rollup,
    subject_sampling_history,
    vial_time_audit,
)
from samplelink.plans.intake.files import (
    ingest_file_set,
    ingest_vial_csv,
    ingest_workbook_cells,
    ingest_workbooks,
    lab_file_audit,
)
from samplelink.plans.intake.layouts import lab_header_check, load_lab_sheets
from samplelink.plans.intake.linking import (
    vials_external_from_files,
    vials_final_from_files,
    vials_from_lab_files,
)
from samplelink.plans.intake.tables import capture_snapshot, source_column_profile
from samplelink.plans.links.deciding import (
    link_candidates,
    link_decisions,
    link_one_to_one,
    link_rule_evidence,
    link_uniqueness_violations,
)
from samplelink.plans.links.quality import (
    captures_claimed_twice,
    link_block_profile,
    link_quality_by_observer,
    sample_accounting,
)
from samplelink.plans.links.repairs import (
    relink_nearest_date,
    relink_similar_comments,
    relink_similar_tags,
    repair_worklist,
    unmatched_diagnosis,
)
from samplelink.plans.links.verdicts import apply_link_reviews, link_outcome_summary
from samplelink.plans.sheets.labels import (
    sheet_database_crosscheck,
    split_vial_ids,
    vial_series_gaps,
)
from samplelink.plans.sheets.rows import sample_row_numbers, sheet_distinct_rows
from samplelink.plans.sheets.standardizing import (
    normalize_coordinates,
    parse_sheet_times,
    samples_standardized,
)
from samplelink.plans.subjects.identity import (
    recover_missing_subjects,
    subject_identity_clusters,
)
from samplelink.plans.subjects.tags import tag_history, tag_lineage
from samplelink.plans.vial_lists.cleaning import (
    backfill_vial_records,
    deduplicate_vial_records,
    vial_csv_round_trip,
    vial_records_upsert,
)
from samplelink.plans.vial_lists.conflicts import (
    approx_frequent_vial_ids,
    vial_conflict_clusters,
    vial_conflict_summary,
)
from samplelink.plans.vial_lists.validating import validate_vial_records
from samplelink.plans.vials.extracting import (
    vials_2008,
    vials_2012,
    vials_2014_2017,
    vials_database,
)
from samplelink.plans.vials.finishing import vials_deduplicated, vials_final
from samplelink.plans.vials.full_run import vials_full_run
from samplelink.plans.vials.linking import (
    report_ambiguous,
    report_unmatched,
    vials_2006,
    vials_2007,
    vials_2009_2011,
    vials_2010,
    vials_combined,
    vials_external,
)
from samplelink.plans.vials.tracing import vial_conflict_origins
from samplelink.streaming.captures import stream_daily_effort, stream_vial_extraction
from samplelink.streaming.deliveries import (
    stream_lab_file_intake,
    stream_vial_conflicts,
)
from samplelink.streaming.samples import (
    stream_link_samples,
    stream_sample_capture_pairs,
)

__all__ = sorted(name for name in globals() if not name.startswith("_"))

# Jobs that read the ``lab_files`` table and therefore also accept a directory of raw files.
RAW_FILE_JOBS = (
    ingest_file_set,
    ingest_vial_csv,
    ingest_workbook_cells,
    ingest_workbooks,
    lab_file_audit,
    lab_header_check,
    load_lab_sheets,
    stream_lab_file_intake,
    vials_external_from_files,
    vials_final_from_files,
    vials_from_lab_files,
)
