"""Test that the Bloom filter keeps every match and prunes most other rows before the shuffle."""

import pytest

from samplelink.llm import bloom, cluster
from samplelink.llm.cluster import join_lookup
from tests.comparing import assert_same_rows
from tests.tables import make_df


def test_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000)
    lookup_df = spark.range(0, 100_000, 10)
    candidates_df, rejected_df = bloom.split_by_bloom_filter(
        df, lookup_df, ["id"], 10_000
    )
    candidate_ids = {row.id for row in candidates_df.collect()}
    assert candidate_ids >= set(range(0, 100_000, 10)) and len(candidate_ids) < 11_000
    assert rejected_df.count() == 100_000 - len(candidate_ids)


def test_empty_lookup_rejects_all_rows(spark):
    candidates_df, rejected_df = bloom.split_by_bloom_filter(
        spark.range(5), spark.range(0), ["id"], 0
    )
    assert candidates_df.isEmpty() and rejected_df.count() == 5


@pytest.mark.parametrize("max_keys", [0, bloom.MAX_KEYS], ids=["overfull", "filtered"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_filtered_join_matches_unfiltered_join(
    spark, monkeypatch, no_broadcasts, how, max_keys
):
    monkeypatch.setattr(bloom, "MAX_KEYS", max_keys)
    matched = [(1, "a"), (1, "a"), (None, "b"), (None, None)]
    unmatched = [(1, "b"), (2, None), (2, None)]
    df = make_df(spark, "id long, name string", matched + unmatched)
    lookup_rows = [(1, "a", 7), (None, "b", 7), (None, None, 7), (3, "c", 7)]
    lookup_df = make_df(spark, "id long, name string, mark int", lookup_rows)
    joined = [(*row, 7) for row in matched]
    expected = {
        "inner": joined,
        "left": joined + [(*row, None) for row in unmatched],
        "left_semi": matched,
        "left_anti": unmatched,
    }
    assert_same_rows(join_lookup(df, lookup_df, ["id", "name"], how), expected[how])


@pytest.mark.parametrize(("length", "is_broadcast"), [(10, True), (1_000, False)])
def test_lookup_is_broadcast_only_within_byte_limit(
    spark, monkeypatch, length, is_broadcast
):
    monkeypatch.setattr(cluster, "MAX_BROADCAST_BYTES", 5_000)
    lookup_df = spark.range(10).selectExpr(
        "id", f"struct(array(repeat('x', {length}))) AS wide"
    )
    plan = (
        join_lookup(spark.range(20), lookup_df, ["id"])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert ("SortMergeJoin" not in plan) == is_broadcast
