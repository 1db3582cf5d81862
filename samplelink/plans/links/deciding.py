"""Candidate captures for each sample, the selected link, and the rule that selected it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from samplelink.functions.dates import YearRange
from samplelink.operators.linkage import DECISION_COLUMNS, Linker
from samplelink.operators.matching import match_one_to_one
from samplelink.plans.sheets.standardizing import samples_standardized
from samplelink.sources.csv_tables import read_written_csv, write_csv
from samplelink.sources.tables import Source, pinned, read_table
from samplelink.study import (
    DETAILED_LAYOUTS,
    EARLY_LAYOUTS,
    LAYOUTS,
    NOT_EXCLUDED,
    OBSERVER_DAY_KEY,
    SAME_COMMENT,
    SAME_LOCATION,
    SAME_WEIGHT,
    SheetLayout,
    get_rules_by_layout,
)
from samplelink.workspace import resolve_output_dir


class AmbiguousLinkError(ValueError):
    """Raised when a sample that must link to at most one capture matches several."""


def prepare_linking(
    spark: SparkSession, source: Source, layouts: Sequence[SheetLayout]
) -> tuple[Linker, DataFrame]:
    """Return a linker over the source's captures and the standardized samples of ``layouts``."""
    source = pinned(
        source,
        YearRange.spanning(year for layout in layouts for year in layout.rules.years),
    )
    linker = Linker(read_table(spark, source, "captures"), get_rules_by_layout(layouts))
    return linker, samples_standardized(spark, source, layouts=layouts)


def _prepare_without_vials(
    spark: SparkSession, source: Source, layouts: Sequence[SheetLayout]
) -> tuple[Linker, DataFrame]:
    """Prepare linking without the vial columns, since the linker materializes every input column."""
    linker, samples = prepare_linking(spark, source, layouts)
    return linker, samples.drop("vial_id", "sample_time")


def check_uniqueness(
    linker: Linker, decisions: DataFrame, output_dir: str, strict: bool
) -> DataFrame:
    """Write and return the uniqueness violations in ``decisions``; if ``strict``, raise on any."""
    path = f"{output_dir}/report_violations"
    violations = linker.violations(decisions)
    write_csv(violations, path)
    report = read_written_csv(decisions.sparkSession, path, violations.schema)
    if strict and (example := report.first()):
        raise AmbiguousLinkError(
            f"sample {example.sample_id} of layout {example.layout} fits "
            f"{example.remaining_count} captures; all such samples are listed in {path}"
        )
    return report


def link_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """List each sample's candidate captures, using the strictest join key that has a match."""
    linker, samples = _prepare_without_vials(spark, source, LAYOUTS)
    return linker.candidates(linker.stored_search(samples)).select(
        "layout",
        "sample_id",
        "capture_id",
        "subject_id",
        "match_tier",
        "candidate_count",
    )


def link_decisions(
    spark: SparkSession, source: Source, *, layouts: Sequence[SheetLayout] = LAYOUTS
) -> DataFrame:
    """Return each sample's linked capture and the deciding rule, or the reason it is unlinked."""
    linker, samples = _prepare_without_vials(spark, source, layouts)
    return linker.decide(samples, used_once=True).selectExpr(
        *linker.sample_key, *DECISION_COLUMNS
    )


def link_uniqueness_violations(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Report the 2006 and 2007 samples that still match several captures, and those captures.

    These layouts have too few fields to break ties. An empty result means the check passed; with
    ``strict``, any violation fails the job.
    """
    linker, samples = _prepare_without_vials(spark, source, EARLY_LAYOUTS)
    resolved_dir = resolve_output_dir(spark, output_dir)
    return check_uniqueness(linker, linker.decide(samples), resolved_dir, strict)


def link_rule_evidence(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate each tie-breaker for every candidate of the samples with multiple candidates.

    ``is_rival`` flags a capture that was not chosen although it is the only one to pass some rule,
    which means that the rules conflict.
    """
    linker, samples = _prepare_without_vials(spark, source, DETAILED_LAYOUTS)
    return linker.candidates(
        linker.decide(samples).filter("candidate_count > 1")
    ).select(
        "layout",
        "sample_id",
        "capture_id",
        "match_tier",
        SAME_LOCATION.passed().alias("same_location"),
        SAME_COMMENT.passed().alias("same_comment"),
        SAME_WEIGHT.passed().alias("same_weight"),
        NOT_EXCLUDED.passed().alias("not_excluded"),
        expr("capture_id = chosen_id AS is_chosen"),
        expr(
            "capture_id != chosen_id AND array_contains(singled_out, capture_id) AS is_rival"
        ),
    )


def link_one_to_one(spark: SparkSession, source: Source) -> DataFrame:
    """Link the detailed layouts so that no capture is used twice.

    For analyses that allow one sample per capture. Pairs are ranked by join key strictness, then by
    agreement on location, comment and weight. A sample whose candidates are all taken stays unlinked.
    """
    linker, samples = _prepare_without_vials(spark, source, DETAILED_LAYOUTS)
    return match_one_to_one(linker, samples, OBSERVER_DAY_KEY)
