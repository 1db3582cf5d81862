"""Tests for one-to-one and fuzzy matching against brute-force reference results."""

from datetime import date
from random import Random

import pytest

from samplelink import jobs
from samplelink.operators.linkage import get_linkable_captures
from samplelink.operators.matching import match_one_to_one
from samplelink.operators.similarity import match_similar_tags, jaccard_join
from samplelink.plans.links.deciding import prepare_linking
from samplelink.sources.tables import read_table
from samplelink.statements import build_statement
from samplelink.study import DETAILED_LAYOUTS, LAYOUTS, OBSERVER_DAY_KEY
from tests.comparing import assert_same_rows, run_sql
from tests.tables import make_df, write_tables


def brute_force_greedy_matches(source):
    ranked_pairs = sorted(
        (
            pair["match_tier"],
            -(4 * pair["same_location"] + 2 * pair["same_text"] + pair["same_weight"]),
            pair["sample_id"],
            pair["capture_id"],
            pair["layout"],
        )
        for pair in run_sql(build_statement("tested_candidates"), source).to_pylist()
        if pair["layout"] in ("2009_2011", "2010")
    )
    matched_ids = set()
    for tier, cost, sample_id, capture_id, layout in ranked_pairs:
        if matched_ids.isdisjoint({(layout, sample_id), capture_id}):
            matched_ids |= {(layout, sample_id), capture_id}
            yield layout, sample_id, capture_id, tier, -cost


def test_one_to_one_matches_brute_force(spark, source):
    assert_same_rows(
        jobs.link_one_to_one(spark, source), brute_force_greedy_matches(source)
    )


@pytest.mark.parametrize("max_block_pairs", [0, 100, 10**6])
def test_one_to_one_is_independent_of_block_size_threshold(
    spark, odd_source, max_block_pairs
):
    linker, samples_df = prepare_linking(spark, odd_source, DETAILED_LAYOUTS)
    matched_df = match_one_to_one(linker, samples_df, OBSERVER_DAY_KEY, max_block_pairs)
    assert_same_rows(matched_df, brute_force_greedy_matches(odd_source))


def test_duplicate_records_do_not_cause_join_explosion(spark, tmp_path):
    ids, day = range(60_000), date(2010, 6, 1)
    source = write_tables(
        tmp_path,
        captures=[
            dict(capture_id=n, subject_id=1, capture_date=day, wgt=1.0) for n in ids
        ],
        sheet_2010=[
            dict(sample_id=n, sample_date=day, vial_id="V", weight=1.0) for n in ids
        ],
        sheet_2009_2011=[],
    )
    assert jobs.vials_2010(spark, source).filter("capture_id = 0").count() == len(ids)
    matched_df = jobs.link_one_to_one(spark, source)
    assert matched_df.filter("sample_id = capture_id").count() == len(ids)


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_tag_variant_blocking_finds_all_matches(spark, odd_source, max_distance):
    unmatched_df = spark.createDataFrame(
        run_sql(build_statement("report_unmatched"), odd_source)
    )
    captures_df = get_linkable_captures(read_table(spark, odd_source, "captures"))
    sql = build_statement("relink_similar_tags").replace(
        "distance <= 2", f"distance <= {max_distance}"
    )
    matched_df = match_similar_tags(
        unmatched_df, captures_df, max_distance, max_direct=0
    )
    assert_same_rows(matched_df, run_sql(sql, odd_source))


@pytest.mark.parametrize("least", [0.1, 0.5, 0.6, 0.75, 1.0])
def test_prefix_filter_finds_all_matches_in_large_block(spark, tmp_path, least):
    rng, day = Random(9), date(2006, 6, 1)

    def random_comment():
        words = rng.choices(range(40), weights=range(1, 41), k=rng.randrange(9))
        return " ".join(f"w{word}" for word in words) or None

    sheets = {layout.table: [] for layout in LAYOUTS}
    sheets["sheet_2006"] = [
        dict(sample_id=n, sample_date=day, comments=random_comment())
        for n in range(300)
    ]
    captures = [
        dict(capture_id=n, subject_id=n, capture_date=day, comments=random_comment())
        for n in range(900)
    ]
    source = write_tables(tmp_path, captures=captures, **sheets)
    expected = run_sql(
        build_statement("relink_similar_comments").replace(">= 0.5", f">= {least}"),
        source,
    )
    assert expected.num_rows > 0
    assert_same_rows(
        jobs.relink_similar_comments(spark, source, min_similarity=least), expected
    )


@pytest.mark.parametrize("max_distance", [1, 2])
def test_fuzzy_matching_finds_all_matches_for_long_tags(spark, tmp_path, max_distance):
    rng, day = Random(3), date(2010, 6, 1)

    def add_typos(tag):
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(1, len(tag))
            tag = tag[:pos] + rng.choice(["", "0", "1"]) + tag[pos + rng.randrange(2) :]
        return tag

    def random_tag(length):
        return "A" + "".join(rng.choices("01", k=length))

    tag_pairs = [
        (random_tag(length), random_tag(length))
        for length in [*range(8, 16), 40] * 4 + [2_000]
    ]
    captures = [
        dict(
            capture_id=n,
            subject_id=n,
            capture_date=day,
            grid="G",
            tag_left=a,
            tag_right=b,
        )
        for n, (a, b) in enumerate(tag_pairs)
    ]
    sheets = {layout.table: [] for layout in LAYOUTS}
    sheets["sheet_2010"] = [
        dict(sample_id=n, sample_date=day, grid="G", obs="other", vial_id="V")
        | dict(zip(("tag_left", "tag_right"), map(add_typos, rng.sample(pair, 2))))
        for n, pair in enumerate(tag_pairs * 6)
    ]
    source = write_tables(tmp_path, captures=captures, **sheets)
    sql = build_statement("relink_similar_tags").replace(
        "distance <= 2", f"distance <= {max_distance}"
    )
    expected = run_sql(sql, source)
    assert expected.num_rows > 50
    assert_same_rows(
        jobs.relink_similar_tags(spark, source, max_distance=max_distance), expected
    )


def test_jaccard_join_distributes_large_block_and_applies_threshold(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    rng = Random(5)
    word_sets = [
        {f"w{n}" for n in rng.sample(range(60), rng.choice([5] * 9 + [13, 26]))}
        for _ in range(2_000)
    ]
    rows = [(1, str(n), n, n, sorted(words)) for n, words in enumerate(word_sets)]
    df = make_df(
        spark,
        "day int, wording string, capture_id long, subject_id long, words array<string>",
        rows,
    )
    query_df = df.filter("capture_id < 1000").drop("capture_id", "subject_id")
    pairs_df = jaccard_join(query_df, df.filter("capture_id >= 1000"), ["day"], 0.4)
    matches = pairs_df.selectExpr(
        "int(wording)", "capture_id", "spark_partition_id()"
    ).collect()
    assert {row[:2] for row in matches} == {
        (a, b)
        for a in range(1_000)
        for b in range(1_000, 2_000)
        if 5 * len(word_sets[a] & word_sets[b]) >= 2 * len(word_sets[a] | word_sets[b])
    }
    assert len({row[2] for row in matches}) > 1
