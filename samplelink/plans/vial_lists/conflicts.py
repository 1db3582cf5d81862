"""Reports on duplicate and conflicting vial ids for manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, expr, lit

from samplelink.functions.text import BLANKS, serial_label, trim_blanks
from samplelink.operators.cleaning import normalize_text
from samplelink.operators.graphs import connected_components
from samplelink.operators.keys import null_safe_join
from samplelink.operators.ordering import OrderedGroups
from samplelink.sources.tables import Source, read_table


def vial_conflict_summary(spark: SparkSession, source: Source) -> DataFrame:
    """List the duplicate vial ids in order, with the most severe conflict among their records.

    Comments that differ only in case and spaces are classified as ``spelling``. Null is treated as
    a distinct value throughout, and records without an id sort last.
    """
    records = normalize_text(read_table(spark, source, "vial_records"))
    duplicate_ids = records.groupBy("vial_id").count().filter("count > 1").drop("count")
    normalized_comment_sql = "struct(replace(lower(comments), ' ', ''))"
    conflict_kind_sql = """
        CASE WHEN year_count > 1 THEN 'year'
             WHEN is_reworded THEN 'comment'
             WHEN comment_count > 1 THEN 'spelling'
             WHEN subject_count > 1 THEN 'subject'
             ELSE 'harmless' END
    """
    summary = (
        null_safe_join(records, duplicate_ids, ["vial_id"], "left_semi")
        .groupBy("vial_id")
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(sample_time IS NULL) AS untimed_count"),
            expr("count(DISTINCT struct(year)) AS year_count"),
            expr("count(DISTINCT struct(comments)) AS comment_count"),
            expr("count(DISTINCT struct(subject_id)) AS subject_count"),
            expr("count(DISTINCT struct(capture_id)) AS capture_count"),
            expr(
                f"min({normalized_comment_sql}) != max({normalized_comment_sql}) AS is_reworded"
            ),
        )
        .withColumn("conflict_kind", expr(conflict_kind_sql))
        .drop("is_reworded")
    )
    ordered_summary = OrderedGroups.of(summary, [], ["vial_id"], max_group_rows=0)
    return ordered_summary.with_number("list_position").rows


def vial_conflict_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster vial ids and captures connected by shared labels, so they can be resolved together.

    A run of labels shifted by one capture forms one long chain. Placeholders create no edges, and
    clusters with a single capture are excluded.
    """
    edges = read_table(spark, source, "vial_records").select(
        "capture_id", serial_label("vial_id", BLANKS).alias("vial_id")
    )
    return (
        connected_components(edges.dropna(), "capture_id", "vial_id")
        .filter("member_count > 1")
        .selectExpr(
            "vial_id",
            "cluster_id",
            "label_count AS cluster_vials",
            "member_count AS cluster_captures",
        )
        .distinct()
    )


def approx_frequent_vial_ids(
    spark: SparkSession, source: Source, *, min_share: float = 0.001
) -> DataFrame:
    """Find likely placeholder ids: those that make up at least ``min_share`` of all non-null ids.

    Nearly all ids are unique, so counting each would shuffle the whole column. A frequent-items
    sketch returns at most ``1 / min_share`` candidates with no false negatives, and a second scan
    counts only those.
    """
    ids = read_table(spark, source, "vial_records").filter("vial_id IS NOT NULL")
    ids = ids.select(trim_blanks("vial_id").alias("vial_id"))
    total_count = ids.count()
    sketch = ids.freqItems(["vial_id"], min_share)
    candidate_ids = sketch.selectExpr("explode(vial_id_freqItems) AS vial_id")
    return (
        ids.join(broadcast(candidate_ids), "vial_id")
        .groupBy("vial_id")
        .agg(count("*").alias("count_estimate"))
        .filter(col("count_estimate") >= min_share * total_count - 1e-6)
        .withColumn("total_count", lit(total_count).cast("bigint"))
    )
