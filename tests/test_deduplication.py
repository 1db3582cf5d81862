"""Tests for deduplication, ID list splitting and time backfilling."""

from samplelink.operators.cleaning import backfill_times, split_id_lists
from samplelink.operators.deduplication import deduplicate
from samplelink.schemas import VIALS_SCHEMA
from tests.comparing import assert_same_rows
from tests.tables import make_df

COLUMNS = ("vial_id", "capture_id", "year", "comments", "subject_id", "sample_time")
RECORDS = [
    ("repeat", 7, 2010, "a", 1, 930),
    ("repeat ", 5, 2010, " a", 2, None),
    ("repeat", None, 2010, "a", 1, 930),
    ("years", 1, 2010, "a", 1, None),
    ("years", 1, 2011, "a", 1, None),
    ("notes", 1, 2010, "a", 1, None),
    ("notes", 1, 2010, "a", 1, None),
    ("notes", 1, 2010, None, 1, None),
    ("blank", 2, 2010, "", 1, None),
    ("blank", 1, 2010, None, 1, None),
    (None, 1, 2010, "a", 1, None),
    ("NA", 2, 2010, "b", 1, None),
]


def make_vials_df(spark):
    return make_df(
        spark, VIALS_SCHEMA, [dict(zip(COLUMNS, record)) for record in RECORDS]
    )


def test_removes_duplicates_and_keeps_all_conflicting_rows(spark):
    deduplicated_df = deduplicate(make_vials_df(spark)).select(
        "vial_id", "capture_id", "sample_time", "problem_duplicate"
    )
    expected = [
        ("repeat", 5, None, False),
        ("blank", 1, None, False),
        *[("years", 1, None, True)] * 2,
        *[("notes", 1, None, True)] * 3,
        (None, 1, None, True),
        (None, 2, None, True),
    ]
    assert_same_rows(deduplicated_df, expected)


def test_conflict_columns_are_configurable(spark):
    deduplicated_df = deduplicate(make_vials_df(spark), conflict_on=["subject_id"])
    assert_same_rows(
        deduplicated_df.filter("problem_duplicate").select("vial_id"), [("repeat",)] * 3
    )
    assert_same_rows(
        deduplicated_df.filter("vial_id = 'years'").select("year"), [(2010,)]
    )


def test_deduplication_is_idempotent_and_order_independent(spark, odd_rows):
    records = odd_rows["vial_records"]
    deduplicated_df = deduplicate(make_df(spark, VIALS_SCHEMA, records))
    assert_same_rows(
        deduplicate(make_df(spark, VIALS_SCHEMA, records[::-1]).repartition(5)),
        deduplicated_df,
    )
    assert_same_rows(
        deduplicate(deduplicated_df.drop("problem_duplicate")), deduplicated_df
    )


def test_second_backfill_imputes_no_times(spark, odd_rows):
    backfilled_df = backfill_times(
        make_df(spark, VIALS_SCHEMA, odd_rows["vial_records"])
    )
    assert not backfilled_df.filter("time_guessed").isEmpty()
    assert backfill_times(backfilled_df).filter("time_guessed").isEmpty()


def test_placeholders_are_dropped_before_splitting_id_lists(spark):
    raw_ids = ["A1, A2,A3", "B1,", " C1 ", "No sample", "unknown", "D1, none", None]
    exploded_df = split_id_lists(
        make_df(spark, "vial_id string", [(text,) for text in raw_ids])
    )
    assert_same_rows(
        exploded_df, [("A1", 1), ("A2", 2), ("A3", 3), ("B1", 1), ("", 2), (" C1 ", 1)]
    )
