"""Incremental jobs that sync a stored table in ``output_dir`` with the capture edit log.

The first run builds the table from the uncorrected captures. Every run then merges only what the
edits change, so captures added later must also arrive as edits. A job can be interrupted at any
point and safely rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_json, xxhash64

from samplelink.functions.dates import in_years
from samplelink.operators.changes import (
    EDIT_ORDER,
    apply_edits,
    get_latest_edits,
    diff_by_key,
    get_edited_versions,
    get_invalid_edits,
    split_by_capture_ids,
    get_upserted_captures,
    filter_valid_edits,
)
from samplelink.operators.extraction import extract_comment_vials
from samplelink.operators.keys import null_safe_join
from samplelink.operators.linkage import DECISION_COLUMNS, Linker, filter_to_sample_days
from samplelink.plans.links.deciding import prepare_linking
from samplelink.schemas import CAPTURE_COLUMNS, SOURCE_SCHEMAS, VIAL_COLUMNS
from samplelink.sources.keyed_table import KeyedTable
from samplelink.sources.tables import Source, read_table
from samplelink.study import DEFAULT_STUDY, StudyConfig
from samplelink.workspace import checkpoint, resolve_output_dir, overwrite_table


def captures_apply_edits(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Merge updates, inserts and deletes into a stored copy of the captures.

    The latest edit per capture wins, regardless of arrival order or batching. A deleted capture
    leaves a tombstone, so an older, late-arriving edit cannot restore it. Invalid edits are written
    to a quarantine table. Returns the stored captures.
    """
    output_path = resolve_output_dir(spark, output_dir)
    table = KeyedTable(spark, f"{output_path}/corrected_captures", ["capture_id"])
    if not table.exists():
        originals = read_table(spark, source, "captures").withColumn(
            "edit_kind", lit("original")
        )
        table.merge(originals.to(SOURCE_SCHEMAS["capture_edits"]))
    edits = read_table(spark, source, "capture_edits")
    overwrite_table(
        get_invalid_edits(edits),
        f"{output_path}/rejected_edits/merge={table.version() + 1}",
    )
    table.merge_first(filter_valid_edits(edits), EDIT_ORDER)
    current_captures = table.read().filter("edit_kind != 'delete'")
    return current_captures.selectExpr(*CAPTURE_COLUMNS, "edit_id AS last_edit_id")


def vials_incremental_refresh(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Refresh the stored comment vials from the full edit log and return the changes.

    Only edited captures are reparsed, using the edit records alone. Each change set is stored under
    its merge version; a removed vial is reported with its old values.
    """
    output_path = resolve_output_dir(spark, output_dir)
    key_columns = ["capture_id", "vial_number"]
    table = KeyedTable(spark, f"{output_path}/comment_vials", key_columns)
    if not table.exists():
        captures = read_table(spark, source, "captures")
        table.merge(extract_comment_vials(captures, study.comment_periods))

    latest_edits = checkpoint(
        get_latest_edits(read_table(spark, source, "capture_edits"))
    )
    old_vials = table.read().join(latest_edits, "capture_id", "left_semi")
    new_vials = extract_comment_vials(
        get_upserted_captures(latest_edits), study.comment_periods
    )
    change_kind_expr = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    vial_exprs = [
        name if name in key_columns else f"coalesce(new, old).{name} AS {name}"
        for name in VIAL_COLUMNS
    ]
    changes = overwrite_table(
        diff_by_key(old_vials, new_vials, key_columns).selectExpr(
            f"{change_kind_expr} AS change_kind",
            *vial_exprs,
            "old.vial_id AS old_vial_id",
        ),
        f"{output_path}/vial_changes/merge={table.version() + 1}",
    )
    table.merge(
        changes.filter("change_kind != 'removed'").select(*VIAL_COLUMNS),
        removed=changes.filter("change_kind = 'removed'"),
    )
    return changes


def links_incremental_refresh(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Refresh the stored links from the full edit log and return those that changed.

    A decision depends only on the captures that share one of the sample's join keys. Relinking is
    therefore limited to samples that share a key with any version of an edited capture, including
    those that only gain or lose a competing candidate. Each change set is stored under its merge
    version.

    Samples added, modified or deleted in the sheets since the last run are also refreshed, but are
    not reported: the change set shows only the effect of the capture edits.
    """
    output_path = resolve_output_dir(spark, output_dir)
    linker, samples = prepare_linking(spark, source, study.layouts)
    samples = samples.withColumn("sample_digest", xxhash64(to_json(struct("*"))))
    key_columns = list(linker.sample_key)
    stored_columns = [*key_columns, *DECISION_COLUMNS, "sample_digest"]
    table = KeyedTable(spark, f"{output_path}/links", key_columns)
    if table.exists():
        upserted_samples = samples.join(
            table.read(), [*key_columns, "sample_digest"], "left_anti"
        )
        orphaned_links = table.read().join(samples, key_columns, "left_anti")
    else:
        table.merge(linker.decide(samples, used_once=True).select(*stored_columns))
        upserted_samples = samples.limit(0)
        orphaned_links = None

    edits = filter_valid_edits(read_table(spark, source, "capture_edits"))
    season_captures = linker.captures.filter(in_years("capture_date", linker.years))
    originals, unedited_captures = split_by_capture_ids(season_captures, edits)
    versions_linker = linker.over(get_edited_versions(originals, edits))
    candidate_samples = checkpoint(versions_linker.within_reach(samples))
    affected_samples = versions_linker.search(candidate_samples).filter(
        "candidate_count > 0"
    )
    affected_samples = checkpoint(
        affected_samples.selectExpr(*samples.columns)
        .unionByName(upserted_samples)
        .distinct()
    )
    # Apply the edits after the date filter, since an edit can move any capture onto these days.
    nearby_captures = filter_to_sample_days(unedited_captures, affected_samples)
    corrected_linker = Linker(
        nearby_captures.union(apply_edits(originals, get_latest_edits(edits))),
        linker.rules,
    )
    relinker = corrected_linker.limited_to(corrected_linker.with_keys(affected_samples))
    new_links = relinker.decide(affected_samples, used_once=True).select(
        *stored_columns
    )
    link_diff = checkpoint(
        diff_by_key(
            null_safe_join(table.read(), affected_samples, key_columns, "left_semi"),
            new_links,
            key_columns,
        )
    )

    report_columns = ("capture_id", "subject_id", "match_rule")
    edit_diff = link_diff.filter("old.sample_digest = new.sample_digest")
    changes = overwrite_table(
        edit_diff.filter(
            " OR ".join(f"NOT old.{name} <=> new.{name}" for name in report_columns)
        ).selectExpr(
            *key_columns,
            *(
                f"{side}.{name} AS {side}_{name}"
                for name in report_columns
                for side in ("old", "new")
            ),
        ),
        f"{output_path}/link_changes/merge={table.version() + 1}",
    )
    table.merge(link_diff.select(*key_columns, "new.*"), removed=orphaned_links)
    return changes
