"""Apply manual review verdicts to the automatic links and measure how often they agree."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, max_by, min_by

from samplelink.operators.keys import prefilter
from samplelink.operators.linkage import count_and_min_aggs, get_linkable_captures
from samplelink.plans.links.deciding import link_decisions
from samplelink.sources.tables import Source, pinned, read_table
from samplelink.study import DETAILED_LAYOUTS
from samplelink.workspace import resolve_output_dir, overwrite_table

PAIR_KEY = ["layout", "sample_id", "capture_id"]


def read_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest non-null ``verdict`` for each sample-capture pair."""
    decided_reviews = read_table(spark, source, "link_reviews").filter(
        "is_match IS NOT NULL"
    )
    return decided_reviews.groupBy(*PAIR_KEY).agg(
        max_by("is_match", "review_id").alias("verdict")
    )


def apply_verdicts(
    links: DataFrame, verdicts: DataFrame, captures: DataFrame
) -> DataFrame:
    """Keep, replace or clear each link according to the verdicts, and record which in ``status``.

    Preserves all columns of ``links``. If present, ``sample_date`` follows the resulting capture.
    """
    approvals = verdicts.filter("verdict")
    referenced_captures = prefilter(
        get_linkable_captures(captures), approvals, ["capture_id"]
    )
    approved_links = (
        approvals.join(
            referenced_captures.select("capture_id", "subject_id", "sample_date"),
            "capture_id",
        )
        .groupBy("layout", "sample_id")
        .agg(
            *count_and_min_aggs("approvals", "approved_"),
            min_by("sample_date", "capture_id").alias("approved_sample_date"),
        )
    )
    status_sql = """
        CASE WHEN verdict THEN 'confirmed'
             WHEN approvals > 0 THEN 'corrected'
             WHEN NOT verdict THEN 'rejected'
             ELSE 'automatic' END
    """
    override_exprs = {
        name: f"CASE status WHEN 'corrected' THEN approved_{name} WHEN 'rejected' THEN NULL "
        f"ELSE {name} END AS {name}"
        for name in ("capture_id", "subject_id", "sample_date")
    }
    return (
        links.join(approved_links, ["layout", "sample_id"], "left")
        .join(verdicts, PAIR_KEY, "left")
        .withColumn("status", expr(status_sql))
        .selectExpr(
            "status", *(override_exprs.get(name, name) for name in links.columns)
        )
    )


def apply_link_reviews(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the links of the detailed layouts with the manual verdicts applied.

    An approved automatic link is ``confirmed``. Otherwise the approved capture with the lowest id
    replaces it, even if it was not a candidate. A declined link with no replacement is ``rejected``.
    """
    source = pinned(source)
    reviewed_links = apply_verdicts(
        link_decisions(spark, source, layouts=DETAILED_LAYOUTS),
        read_verdicts(spark, source),
        read_table(spark, source, "captures"),
    ).select("layout", "sample_id", "status", "capture_id", "subject_id")
    return overwrite_table(
        reviewed_links, f"{resolve_output_dir(spark, output_dir)}/reviewed_links"
    )


def link_outcome_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sample count and reviewer confirmation rate per layout, match tier and rule.

    Unmatched samples are reported as tier 0.
    """
    return (
        link_decisions(spark, source)
        .join(read_verdicts(spark, source), PAIR_KEY, "left")
        .groupBy("layout", expr("coalesce(match_tier, 0) AS match_tier"), "match_rule")
        .agg(
            expr("count(*) AS sample_count"),
            expr("count(*) / sum(count(*)) OVER (PARTITION BY layout) AS layout_share"),
            expr("count(verdict) AS reviewed_count"),
            expr("try_divide(count_if(verdict), count(verdict)) AS confirmed_share"),
        )
    )
