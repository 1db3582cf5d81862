"""Stages 3 and 4: deduplicate vial records and backfill missing sample times."""

from pyspark.sql import DataFrame, SparkSession

from samplelink.operators.cleaning import backfill_times
from samplelink.operators.deduplication import deduplicate
from samplelink.plans.vials import outputs
from samplelink.plans.vials.linking import build_combined_vials
from samplelink.sources.tables import Source
from samplelink.study import DEFAULT_STUDY, StudyConfig
from samplelink.workspace import checkpoint, checkpoint_to_table, resolve_output_dir


def build_deduplicated_vials(
    spark: SparkSession,
    source: Source,
    study: StudyConfig = DEFAULT_STUDY,
    output_dir: str | None = None,
    decisions: DataFrame | None = None,
) -> DataFrame:
    """Build ``vials_deduplicated`` without writing it. Strict mode reports to ``output_dir``.

    Pass ``decisions`` to reuse existing link decisions for the source's samples.
    """
    combined = build_combined_vials(
        spark, source, study, output_dir, decisions=decisions
    )
    return deduplicate(checkpoint_to_table(combined), study.conflict_on)


def get_usable_vials(
    spark: SparkSession, source: Source, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Return the final vials that have a non-null ID and no conflicting duplicates."""
    vials = build_deduplicated_vials(spark, source, study)
    return backfill_times(vials.filter("vial_id IS NOT NULL AND NOT problem_duplicate"))


def vials_deduplicated(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    input_dir: str | None = None,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Stage 3: write the vials with redundant duplicates removed and conflicting ones flagged.

    If ``input_dir`` is set, read the stage 2 output from there instead of reading ``source``.
    """
    if input_dir:
        vials = deduplicate(
            checkpoint(outputs.COMBINED_OUTPUT.read(spark, input_dir)),
            study.conflict_on,
        )
    else:
        vials = build_deduplicated_vials(spark, source, study, output_dir)
    resolved_dir = resolve_output_dir(spark, output_dir)
    outputs.DEDUPLICATED_OUTPUT.write(vials, resolved_dir)
    return outputs.DEDUPLICATED_OUTPUT.read(spark, resolved_dir)


def vials_final(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    input_dir: str | None = None,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Stage 4: write the final vial table, with missing times inferred from the comments.

    If ``input_dir`` is set, read the stage 3 output from there instead of reading ``source``.
    """
    if input_dir:
        vials = outputs.DEDUPLICATED_OUTPUT.read(spark, input_dir)
    else:
        vials = build_deduplicated_vials(spark, source, study, output_dir)
    resolved_dir = resolve_output_dir(spark, output_dir)
    outputs.FINAL_OUTPUT.write(backfill_times(vials), resolved_dir)
    return outputs.FINAL_OUTPUT.read(spark, resolved_dir)
