"""Identify animals by their tags when a subject id is missing or an animal has several ids."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, last

from samplelink.operators.graphs import connected_components
from samplelink.operators.keys import first_per_key, null_safe_join
from samplelink.plans.subjects.tags import explode_ears, read_tagged_captures
from samplelink.sources.tables import Source


def recover_missing_subjects(spark: SparkSession, source: Source) -> DataFrame:
    """Propose a subject for each capture that has none, from the last sighting of one of its tags.

    Sightings are pre-aggregated to one row per tag and day, so the forward-fill window runs over a
    tag's days rather than its captures. The proposal is null if there is no earlier sighting.
    """
    sightings = explode_ears(read_tagged_captures(spark, source))
    tag_day_key = ["tag", "capture_date"]
    identified_capture_sql = "IF(subject_id IS NULL, NULL, capture_id)"
    daily_sightings = (
        sightings.dropna(subset=tag_day_key)
        .groupBy(*tag_day_key)
        .agg(
            expr(f"min({identified_capture_sql}) AS capture_id"),
            expr(f"min_by(subject_id, {identified_capture_sql}) AS subject_id"),
            expr("bool_or(subject_id IS NULL) AS is_asked"),
        )
    )
    sighting_col = expr(
        "IF(capture_id IS NULL, NULL, struct(subject_id, capture_id, capture_date))"
    )
    tag_window = Window.partitionBy("tag").orderBy("capture_date")
    last_seen = daily_sightings.select(
        *tag_day_key,
        "is_asked",
        last(sighting_col, True).over(tag_window).alias("seen"),
    )
    proposals = null_safe_join(
        sightings.filter("subject_id IS NULL"),
        last_seen.filter("is_asked"),
        tag_day_key,
    ).selectExpr(
        "capture_id",
        "seen.subject_id AS proposed_subject_id",
        "seen.capture_id AS evidence_capture_id",
        "datediff(capture_date, seen.capture_date) AS days_before",
    )
    return first_per_key(
        proposals, ["capture_id"], ["days_before", "evidence_capture_id"]
    )


def subject_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster subject ids connected by shared tags, to find animals registered more than once."""
    subject_tags = explode_ears(
        read_tagged_captures(spark, source).filter("subject_id IS NOT NULL")
    )
    return (
        connected_components(subject_tags, "subject_id", "tag")
        .selectExpr(
            "subject_id",
            "cluster_id",
            "member_count AS cluster_size",
            "label_count AS cluster_tags",
        )
        .distinct()
    )
