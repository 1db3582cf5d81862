"""Link quality metrics and row count reconciliation for the lab sheets."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, expr, isnull, lit, when

from samplelink.functions.dates import in_years
from samplelink.operators.cleaning import is_placeholder
from samplelink.operators.keys import null_safe_join
from samplelink.operators.linkage import Linker
from samplelink.plans.links.deciding import prepare_linking
from samplelink.plans.sheets.standardizing import read_sheets, samples_standardized
from samplelink.sources.tables import Source, pinned, read_table
from samplelink.study import DETAILED_LAYOUTS, LAYOUTS, get_rules_by_layout

# Columns that each candidate join key adds to a layout's blocking key.
CANDIDATE_JOIN_KEYS = {
    "day": (),
    "left_tag": ("tag_left",),
    "right_tag": ("tag_right",),
    "both_tags": ("tag_left", "tag_right"),
}
SAMPLE_OUTCOMES = (
    "ineligible",
    "unmatched",
    "pruned",
    "violation",
    "placeholder",
    "kept",
)


def sample_accounting(spark: SparkSession, source: Source) -> DataFrame:
    """Count each lab file's rows by outcome, so that no row is dropped silently.

    The six outcome counts sum to ``sheet_rows``, and ``vial_rows`` sums to the stage 2 row count.
    """
    source = pinned(source)
    sheets = read_sheets(spark, source, LAYOUTS)
    linker = Linker(read_table(spark, source, "captures"), get_rules_by_layout(LAYOUTS))
    outcome_col = (
        when(isnull("capture_id"), col("match_rule"))
        .when(is_placeholder(col("vial_id")), "placeholder")
        .otherwise("kept")
    )
    columns = ["layout", "source_file", "vial_id"]
    eligible = linker.decide(sheets.filter("is_due")).select(
        *columns, outcome_col.alias("fate")
    )
    ineligible = sheets.filter("is_due IS NOT TRUE").selectExpr(
        *columns, "'ineligible' AS fate"
    )
    return (
        eligible.union(ineligible)
        .groupBy("layout", "source_file")
        .agg(
            expr("count(*) AS sheet_rows"),
            *(
                expr(f"count_if(fate = '{outcome}') AS {outcome}_rows")
                for outcome in SAMPLE_OUTCOMES
            ),
            expr("sum(IF(fate = 'kept', size(split(vial_id, ',')), 0)) AS vial_rows"),
        )
    )


def link_quality_by_observer(spark: SparkSession, source: Source) -> DataFrame:
    """Count unmatched samples and weak links, and compare weights, per grid and observer.

    ``tagless_count`` counts links that match only on tags that are missing on both sides.
    """
    linker, samples = prepare_linking(spark, source, DETAILED_LAYOUTS)
    capture_details = linker.captures.filter(
        in_years("capture_date", linker.years)
    ).selectExpr(
        "capture_id", "tag_left AS worn_left", "tag_right AS worn_right", "wgt"
    )
    shares_no_tag = "(tag_left = worn_left OR tag_right = worn_right) IS NOT TRUE"
    return (
        linker.decide(samples)
        .join(capture_details, "capture_id", "left")
        .groupBy("grid", "obs")
        .agg(
            expr("count(*) AS sample_count"),
            expr("count_if(match_rule = 'unmatched') AS unmatched_count"),
            expr("count_if(match_tier > 1) AS one_tag_count"),
            expr("count_if(match_rule = 'fallback') AS fallback_count"),
            expr(
                f"count_if(capture_id IS NOT NULL AND {shares_no_tag}) AS tagless_count"
            ),
            expr("avg(abs(weight - wgt)) AS weight_gap_mean"),
        )
    )


def captures_claimed_twice(spark: SparkSession, source: Source) -> DataFrame:
    """List the captures that are linked to more than one sample.

    A single distinct vial id suggests a duplicate row; several suggest conflicting vials.
    ``has_rival`` means that one of the samples had another candidate and may be mislinked.
    """
    linker, samples = prepare_linking(spark, source, LAYOUTS)
    return (
        linker.decide(samples)
        .filter("capture_id IS NOT NULL")
        .groupBy("capture_id", "subject_id")
        .agg(
            expr("count(*) AS sample_count"),
            expr("count(DISTINCT vial_id) AS vial_count"),
            expr("count(DISTINCT sample_time) AS time_count"),
            expr("bool_or(candidate_count > 1) AS has_rival"),
        )
        .filter("sample_count > 1")
    )


def link_block_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile candidate join keys by matched samples, uniquely matched samples and pair count.

    Each key is evaluated on all samples. Pairs are counted from group sizes, never materialized.
    """
    profiling_rules = {
        name: replace(
            rules, tiers=tuple(CANDIDATE_JOIN_KEYS.values()), capture_filter="true"
        )
        for name, rules in get_rules_by_layout(LAYOUTS).items()
    }
    linker = Linker(read_table(spark, pinned(source), "captures"), profiling_rules)
    keyed_samples = linker.with_keys(samples_standardized(spark, source))
    key_name = element_at(lit(list(CANDIDATE_JOIN_KEYS)), col("match_tier")).alias(
        "key_name"
    )
    return (
        null_safe_join(keyed_samples, linker.key_counts, ["link_key"])
        .fillna({"candidate_count": 0})
        .groupBy("layout", key_name)
        .agg(
            expr("sum(candidate_count) AS pair_count"),
            expr("count_if(candidate_count > 0) AS reached_samples"),
            expr("count_if(candidate_count = 1) AS unique_samples"),
            expr("max(candidate_count) AS max_candidates"),
        )
    )
