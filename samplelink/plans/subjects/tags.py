"""Ear tag history and lineage. Case, padding and invalid tags such as ``RIP`` are ignored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, max_by

from samplelink.functions.text import serial_label
from samplelink.operators.graphs import resolve_chains
from samplelink.operators.keys import null_safe_join
from samplelink.operators.ordering import OrderedGroups
from samplelink.sources.tables import Source, pinned, read_table
from samplelink.workspace import checkpoint

CAPTURE_ORDER = ("capture_date", "capture_id")


def read_tagged_captures(spark: SparkSession, source: Source) -> DataFrame:
    """Read each capture's id, subject and date, with both tags normalized."""
    tag_columns = [serial_label(name).alias(name) for name in ("tag_left", "tag_right")]
    captures = read_table(spark, pinned(source), "captures")
    return captures.select("capture_id", "subject_id", "capture_date", *tag_columns)


def explode_ears(captures: DataFrame) -> DataFrame:
    """Unpivot the tags into two rows per capture, with ``ear`` (0 left, 1 right) and ``tag``."""
    unpivot_sql = "stack(2, 0, tag_left, 1, tag_right) AS (ear, tag)"
    return captures.selectExpr("capture_id", "subject_id", "capture_date", unpivot_sql)


def tag_history(spark: SparkSession, source: Source) -> DataFrame:
    """Group each subject's consecutive captures into periods with the same pair of tags.

    This explains the links that matched on only one tag. Captures with a missing tag do not end a
    period; a pair that reappears later starts a new one.
    """
    tag_columns = ("tag_left", "tag_right")
    captures_by_subject = OrderedGroups.of(
        read_tagged_captures(spark, source).dropna(), ["subject_id"], CAPTURE_ORDER
    )
    is_period_start = expr("int(NOT before <=> struct(tag_left, tag_right))")
    periods = checkpoint(
        captures_by_subject.with_previous("before", tag_columns)
        .with_running_total("period_number", is_period_start)
        .rows.groupBy(
            "subject_id", expr("int(period_number) AS period_number"), *tag_columns
        )
        .agg(
            F.min("capture_date").alias("first_date"),
            F.max("capture_date").alias("last_date"),
            count("*").alias("capture_count"),
        )
    )
    next_periods = periods.filter("period_number > 1").selectExpr(
        "subject_id", "period_number - 1 AS period_number", "first_date AS replaced_on"
    )
    return periods.join(next_periods, ["subject_id", "period_number"], "left")


def tag_lineage(spark: SparkSession, source: Source) -> DataFrame:
    """Map each tag to its current tag by following the chain of replacements.

    A tag is replaced when the next tag on the same ear has a later first-seen date. This prevents
    cycles and ignores reverts to an old tag. If a tag has several replacements, the latest is used.
    """
    sightings = explode_ears(read_tagged_captures(spark, source)).dropna()
    first_seen = checkpoint(
        sightings.groupBy("tag").agg(F.min("capture_date").alias("debut"))
    )
    sightings_by_ear = OrderedGroups.of(sightings, ["subject_id", "ear"], CAPTURE_ORDER)
    changes = (
        sightings_by_ear.with_previous("before", ["tag"])
        .rows.filter("before.tag != tag")
        .groupBy(expr("before.tag AS node"), "tag")
        .agg(expr("max(struct(capture_date, capture_id, ear)) AS seen"))
    )
    dated_changes = null_safe_join(
        null_safe_join(changes, first_seen, ["tag"]),
        first_seen.toDF("node", "old_debut"),
        ["node"],
    )
    replacements = dated_changes.filter("debut > old_debut")
    edges = replacements.groupBy("node").agg(max_by("tag", "seen").alias("next"))
    chains = resolve_chains(edges).withColumnRenamed("node", "tag")
    return first_seen.join(chains, "tag", "left").selectExpr(
        "tag",
        "next AS next_tag",
        "coalesce(last, tag) AS current_tag",
        "coalesce(hops, 0) AS hop_count",
    )
