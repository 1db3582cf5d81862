"""Tests that the repair worklist shuffles only candidate captures for unmatched samples."""

from datetime import date, timedelta

from samplelink import jobs
from samplelink.operators import keys
from samplelink.schemas import SOURCE_SCHEMAS
from tests.comparing import assert_matches_statement, assert_same_rows
from tests.shuffles import measure_shuffle_bytes
from tests.tables import write_tables

DAY = date(2010, 6, 1)


def test_captures_matching_only_on_tags_are_not_shuffled(spark, large_plans, tmp_path):
    tags = dict(tag_left="L", tag_right="R")
    captures = [
        tags
        | dict(capture_id=n, subject_id=n, capture_date=DAY + timedelta(n), grid=str(n))
        for n in range(1, 100_000)
    ]
    sample = tags | dict(sample_id=1, sample_date=DAY, grid="1", vial_id="A")
    tables = dict.fromkeys(SOURCE_SCHEMAS, []) | dict(
        captures=captures, sheet_2010=[sample]
    )
    source = write_tables(tmp_path, **tables)
    worklist, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: jobs.repair_worklist(spark, source).toArrow()
    )
    assert_same_rows(
        worklist.select(["reason", "slip", "capture_id"]), [("other_date", "date", 1)]
    )
    assert 0 < shuffle_bytes < 10 * len(captures)


def test_saturated_bloom_filters_do_not_change_worklist(
    spark, large_plans, monkeypatch, odd_source
):
    monkeypatch.setattr(keys, "MAX_FILTER_WORDS", 3)
    assert_matches_statement(
        jobs.repair_worklist(spark, odd_source), "repair_worklist", odd_source
    )
