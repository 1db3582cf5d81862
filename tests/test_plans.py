"""Tests for query plan properties that affect performance on large tables."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from samplelink import jobs, workspace
from samplelink.operators import keys
from samplelink.operators.deduplication import deduplicate
from samplelink.operators.keys import null_safe_join, skew_join, prefilter
from samplelink.operators.linkage import Linker
from samplelink.plans.links.deciding import prepare_linking
from samplelink.schemas import SAMPLES_SCHEMA, SOURCE_SCHEMAS, VIALS_SCHEMA
from samplelink.study import LAYOUT_2010, get_rules_by_layout
from tests.comparing import assert_same_rows
from tests.tables import make_df

# Adaptive query execution (AQE) size thresholds, scaled down for test data.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "200",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}
ONE_THIRD_NULL_EXPR = "IF(id % 3 = 0, NULL, string(id))"


def get_final_plan(df) -> str:
    df.toArrow()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return re.sub(r"#\d+L?", "", plan)


@pytest.mark.parametrize(
    "job", [jobs.vials_2008, jobs.vials_2012, jobs.vials_2014_2017]
)
def test_extraction_pushes_down_date_filter_and_prunes_columns(spark, odd_source, job):
    plan = get_final_plan(job(spark, odd_source))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(capture_date,20", plan)
    assert "tag_left" not in plan


@pytest.mark.parametrize(
    "job",
    [
        jobs.vials_database,
        jobs.samples_standardized,
        jobs.missed_vial_mentions,
        jobs.split_vial_ids,
    ],
)
def test_row_wise_job_has_no_shuffle_or_python_udf(spark, odd_source, job):
    assert not re.search(
        "Exchange|Python|Arrow", get_final_plan(job(spark, odd_source))
    )


def test_search_pushes_down_capture_filters_and_prunes_columns(spark, odd_source):
    linker, samples_df = prepare_linking(spark, odd_source, [LAYOUT_2010])
    plan = get_final_plan(linker.search(samples_df))
    assert re.search(
        r"PushedFilters: .*IsNotNull\(subject_id\).*\(capture_date,2010-01-01", plan
    )
    assert "wgt" not in plan


def test_ranking_applies_top_n_limit_before_shuffle(spark, odd_source):
    assert re.search(
        r"row_number\(\), 20, Partial",
        get_final_plan(jobs.comment_shapes(spark, odd_source)),
    )


def test_search_splits_skewed_join_key_across_tasks(spark, settings):
    settings(CLUSTER_LIKE_CONF)
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "id AS sample_id",
        "id AS capture_id",
        "id AS subject_id",
        "'2010' AS layout",
        "DATE'2010-06-01' AS sample_date",
        "DATE'2010-06-01' AS capture_date",
        f"{ONE_THIRD_NULL_EXPR} AS tag_left",
        f"{ONE_THIRD_NULL_EXPR} AS tag_right",
    )
    linker = Linker(
        df.to(SOURCE_SCHEMAS["captures"]), get_rules_by_layout([LAYOUT_2010])
    )
    assert "skew=true" in get_final_plan(linker.search(df.to(SAMPLES_SCHEMA)))


def test_deduplicate_splits_skewed_vial_id_across_tasks(spark, settings):
    settings(CLUSTER_LIKE_CONF)
    df = spark.range(60_000, numPartitions=8)
    vials_df = df.selectExpr(
        f"{ONE_THIRD_NULL_EXPR} AS vial_id", "md5(string(id)) AS comments"
    )
    plan = get_final_plan(deduplicate(vials_df.to(VIALS_SCHEMA)))
    assert "skew=true" in plan and "ReusedExchange" in plan and "Window" not in plan


def test_skew_join_returns_all_pairs_and_distributes_hot_key(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    left_df = spark.range(9_000, numPartitions=1).selectExpr(
        "id", f"{ONE_THIRD_NULL_EXPR} AS key"
    )
    right_df = left_df.filter("id < 600").withColumnRenamed("id", "partner")
    pairs_df = skew_join(left_df, right_df, ["key"], ["id"])
    partition_sizes = [
        row["count"] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == pairs_df.distinct().count() == 3_000 * 200 + 400
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_null_safe_join_handles_hash_collisions(spark):
    join_keys = [("a", None), (None, "a"), (None, None)]
    df = make_df(spark, "first string, second string", join_keys)
    lookup_df = make_df(
        spark,
        "first string, second string, n int",
        [(*key, n) for n, key in enumerate(join_keys)],
    )
    assert_same_rows(null_safe_join(df, lookup_df, ["first", "second"]), lookup_df)
    with pytest.raises(TypeError, match="different types"):
        null_safe_join(lookup_df, spark.range(3).toDF("n"), ["n"])


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10, True), (9, False)])
def test_prefilter_broadcasts_only_up_to_its_limit(
    spark, settings, monkeypatch, limit, is_broadcast
):
    settings(CLUSTER_LIKE_CONF)
    monkeypatch.setattr(keys, "MAX_BROADCAST_HASHES", limit)
    filtered_df = prefilter(spark.range(100), spark.range(10), ["id"])
    assert ("Broadcast" in get_final_plan(filtered_df)) == is_broadcast
    assert_same_rows(filtered_df, spark.range(10))


def test_large_prefilter_avoids_join_and_keeps_all_matches_with_few_false_positives(
    spark, large_plans
):
    df = spark.range(100_000).selectExpr("id", "string(nullif(id, 0)) AS key")
    filtered_df = prefilter(df, df.filter("id % 5 = 0"), ["key"])
    assert "Join" not in get_final_plan(filtered_df)
    ids = {row.id for row in filtered_df.collect()}
    assert ids >= set(range(0, 100_000, 5)) and len(ids) < 21_000


def test_stored_search_returns_one_row_per_sample_with_strictest_tier(spark):
    date_fields = dict.fromkeys(["sample_date", "capture_date"], date(2010, 6, 1))
    capture = date_fields | dict(
        capture_id=1, subject_id=1, tag_left="L", tag_right="R"
    )
    sample_tags = [
        (1, "LR"),
        (1, "LR"),
        (2, "XR"),
        (2, "LR"),
        (3, "XR"),
        (4, "XX"),
        (None, "LX"),
    ]
    samples = [
        date_fields | dict(layout="2010", sample_id=n, tag_left=left, tag_right=right)
        for n, (left, right) in sample_tags
    ]
    linker = Linker(
        make_df(spark, SOURCE_SCHEMAS["captures"], [capture]),
        get_rules_by_layout([LAYOUT_2010]),
    )
    result_df = linker.stored_search(make_df(spark, SAMPLES_SCHEMA, samples)).select(
        "sample_id", "match_tier"
    )
    assert_same_rows(result_df, [(1, 1), (2, 1), (3, 3), (4, None), (None, 2)])


def test_cluster_without_checkpoint_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(spark)
