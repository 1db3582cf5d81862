"""The reports and audits on tables small enough to work their results out by hand."""

from datetime import date

import pytest

from samplelink import jobs
from samplelink.schemas import SOURCE_SCHEMAS
from tests.comparing import assert_same_rows
from tests.tables import write_tables

DAY = date(2010, 6, 10)
KEY = dict(grid="G", obs="O", tag_left="L1", tag_right="R1")


def capture(capture_id, day=DAY, **changes):
    """A capture of subject 100 + its id, on the same key as a plain ``sample``."""
    identity = dict(capture_id=capture_id, subject_id=100 + capture_id)
    return KEY | identity | dict(capture_date=day) | changes


def sample(sample_id, day=DAY, **changes):
    origin = dict(sample_id=sample_id, source_file="a", source_row=sample_id + 1)
    return KEY | origin | dict(sample_date=day, vial_id=f"V{sample_id}") | changes


def make_reviews(*verdicts):
    names = ("sample_id", "capture_id", "is_match")
    return [
        dict(zip(names, own), review_id=n, layout="2010")
        for n, own in enumerate(verdicts)
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Runs a job on the given tables; all others are empty."""

    def on_tables(job, **tables):
        folder = tmp_path / job.__name__
        return job(
            spark, write_tables(folder, **dict.fromkeys(SOURCE_SCHEMAS, []) | tables)
        )

    return on_tables


def test_every_reason_for_staying_unmatched(run):
    def tags(n):
        return dict(tag_left=f"L{n}", tag_right=f"R{n}")

    samples = [
        sample(0, None),
        sample(1, date(2011, 1, 1)),
        sample(2, tag_left=None, tag_right=None),
    ]
    samples += [sample(n, **tags(n)) for n in range(3, 9)]
    captures = [
        capture(1, subject_id=None, **tags(3)),
        capture(2, obs="X", **tags(3)),
        capture(3, obs="X", **tags(4)),
        capture(4, tag_left="R5", tag_right="L5"),
        capture(5, grid="X", **tags(5)),
        capture(6, grid="X", **tags(6)),
        capture(7, date(2005, 1, 1), **tags(6)),
        capture(8, date(2005, 1, 1), tag_left="X", tag_right="R7"),
        capture(9, date(2005, 1, 1), grid="X", **tags(8)),
    ]
    reasons = (
        """outside_period outside_period no_tags no_subject other_details swapped_tags
        other_grid other_date unknown_tags""".split()
    )
    found = run(jobs.unmatched_diagnosis, captures=captures, sheet_2010=samples)
    assert_same_rows(found.drop("layout"), enumerate(reasons))


def test_every_status_of_a_reviewed_link(run):
    captures = [
        capture(1),
        capture(2, grid="X"),
        capture(3, grid="X"),
        capture(0, subject_id=None),
    ]
    verdicts = make_reviews(
        *[(1, 2, True), (1, 1, False), (1, 1, True), (1, 1, None)],
        *[(2, 3, True), (2, 2, True)],
        *[(3, 1, True), (3, 1, False)],
        *[(4, 2, False), (4, 0, True), (4, 99, True)],
        (6, 3, True),
    )
    samples = [*map(sample, range(1, 5)), sample(5, grid="Y"), sample(6, grid="Y")]
    found = run(
        jobs.apply_link_reviews,
        captures=captures,
        sheet_2010=samples,
        link_reviews=verdicts,
    )
    expected = [
        (1, "confirmed", 1, 101),
        (2, "corrected", 2, 102),
        (3, "rejected", None, None),
        (4, "automatic", 1, 101),
        (5, "automatic", None, None),
        (6, "corrected", 3, 103),
    ]
    assert_same_rows(found.drop("layout"), expected)


def test_every_sheet_row_is_accounted_for(run):
    day = date(2007, 6, 1)
    noted = {"G": ["ok"], "pruned": ["handled", "hndld"], "violation": ["ok", "fine"]}
    pairs = [(grid, comments) for grid in noted for comments in noted[grid]]
    tables = dict(
        captures=[
            capture(n, day, grid=grid, comments=text)
            for n, (grid, text) in enumerate(pairs)
        ],
        sheet_2007=[
            sample(1, DAY),
            sample(2, day, vial_id=None),
            *(
                sample(n, day, grid=grid)
                for n, grid in enumerate(["X", "pruned", "violation"], 3)
            ),
            sample(6, day, vial_id="A1, NONE"),
            sample(7, day, vial_id="A1,,A2"),
            sample(8, day),
            sample(9, day, source_file="b"),
        ],
    )
    expected = [
        ("2007", "a", 8, 2, 1, 1, 1, 1, 2, 4),
        ("2007", "b", 1, 0, 0, 0, 0, 0, 1, 1),
    ]
    assert_same_rows(run(jobs.sample_accounting, **tables), expected)
    assert run(jobs.vials_external, **tables).count() == 4 + 1


def test_column_profile(run):
    grids = [None, None, "", " \t", "a", "a", "A", "a "]
    profile = run(
        jobs.source_column_profile,
        captures=[capture(n, grid=g) for n, g in enumerate(grids)],
    )
    found = profile.filter(
        "column_name = 'grid' AND table_name IN ('captures', 'sheet_2007')"
    )
    expected = [
        ("captures", "grid", 8, 2, 2, 1, 6, 2),
        ("sheet_2007", "grid", 0, 0, 0, 0, 0, 0),
    ]
    assert_same_rows(found, expected)


def test_rows_typed_twice(run):
    rows = [
        sample(n, vial_id="V", source_file=file) for n, file in zip((5, 3, 4), "aab")
    ]
    rows += [sample(6, vial_id="V", comments=""), sample(7, vial_id="v")]
    expected = [(3, "V", 3, 2), (6, "V", 1, 1), (7, "v", 1, 1)]
    assert_same_rows(
        run(jobs.sheet_distinct_rows, sheet_2010=rows).drop("layout"), expected
    )


def test_rules_that_contradict_each_other(run):
    captures = [
        capture(1, locx="2.5", locy="1", comments="Released"),
        capture(2, wgt=200.0, comments="calm"),
        capture(3, comments="calm"),
    ]
    samples = [sample(1, locx="B.5", locy="1", weight=200.0, comments="calm")]
    expected = [
        (1, 1, True, False, False, False, True, False),
        (2, 1, False, True, True, True, False, True),
        (3, 1, False, True, False, True, False, False),
    ]
    found = run(jobs.link_rule_evidence, captures=captures, sheet_2010=samples)
    assert_same_rows(found.drop("layout", "sample_id"), expected)


# Samples 1 and 2 fit capture 1 by both tags and sample 3 by the right one. Samples 4 and 5 have no
# tags and fall back on capture 2, and sample 6 fits nothing.
NO_TAGS = dict(tag_left=None, tag_right=None)
MIXED_LINKS = dict(
    captures=[capture(1, wgt=200.0), capture(2, **NO_TAGS), capture(3, **NO_TAGS)],
    sheet_2010=[
        sample(1, weight=190.0, raw_time="9:30"),
        sample(2, weight=205.0, raw_time="930", vial_id="V1"),
        sample(3, tag_left="X"),
        sample(4, **NO_TAGS),
        sample(5, **NO_TAGS),
        sample(6, obs=None),
    ],
    link_reviews=make_reviews((1, 1, True), (2, 1, False), (3, 1, None), (4, 3, True)),
)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            jobs.link_outcome_summary,
            [
                ("2010", 1, "unique", 2, 2 / 6, 2, 0.5),
                ("2010", 3, "unique", 1, 1 / 6, 0, None),
                ("2010", 1, "fallback", 2, 2 / 6, 0, None),
                ("2010", 0, "unmatched", 1, 1 / 6, 0, None),
            ],
        ),
        (
            jobs.link_quality_by_observer,
            [("G", "O", 5, 0, 1, 2, 2, 7.5), ("G", None, 1, 1, 0, 0, 0, None)],
        ),
        (
            jobs.captures_claimed_twice,
            [(1, 101, 3, 2, 1, False), (2, 102, 2, 2, 0, True)],
        ),
        (
            jobs.link_block_profile,
            [
                ("2010", "day", 15, 5, 0, 3),
                ("2010", "left_tag", 6, 4, 2, 2),
                ("2010", "right_tag", 7, 5, 3, 2),
                ("2010", "both_tags", 6, 4, 2, 2),
            ],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", "rows"),
)
def test_summaries_of_mixed_links(run, job, expected):
    assert_same_rows(run(job, **MIXED_LINKS), expected)


def test_nearest_date_prefers_the_earlier_day_and_then_the_lower_id(run):
    days = {1: 12, 3: 8, 2: 8, 4: 13, 5: 14}
    captures = [capture(n, date(2010, 6, day)) for n, day in days.items()]
    captures.append(capture(6, date(2010, 6, 9), subject_id=None))
    found = run(jobs.relink_nearest_date, captures=captures, sheet_2010=[sample(1)])
    assert_same_rows(found, [("2010", 1, 2, 102, -2, 4)])


def test_worklist_names_the_smallest_slip(run):
    captures = [
        capture(1, grid="case", tag_left="l1", tag_right="r1"),
        capture(2, date(2010, 6, 11), grid="case"),
        capture(3, grid="date", tag_left="L7", tag_right="R7"),
        capture(4, date(2010, 6, 11), grid="date"),
        capture(5, grid="typo", tag_left="L7", tag_right="R7"),
        capture(6, date(2006, 6, 1), comments="calm, left ear torn"),
    ]
    found = run(
        jobs.repair_worklist,
        captures=captures,
        sheet_2010=[
            sample(n, grid=grid)
            for n, grid in enumerate(["case", "date", "typo", "none"])
        ],
        sheet_2006=[sample(9, date(2006, 6, 1), comments="Left ear torn")],
    )
    expected = [
        ("2010", 0, "a", 1, "V0", "other_date", "tags", 1, 101, True),
        ("2010", 1, "a", 2, "V1", "other_date", "date", 4, 104, True),
        ("2010", 2, "a", 3, "V2", "unknown_tags", "tags", 5, 105, False),
        ("2010", 3, "a", 4, "V3", "unknown_tags", None, None, None, None),
        ("2006", 9, "a", 10, "V9", "other_details", "comment", 6, 106, False),
    ]
    assert_same_rows(found, expected)


def test_missing_subject_comes_from_the_latest_sighting_of_a_tag(run):
    captures = [
        capture(1, date(2010, 6, 1)),
        capture(3, date(2010, 6, 7), tag_left=" r1 ", tag_right="-"),
        capture(4, date(2010, 6, 7)),
        capture(2, date(2010, 6, 11)),
        capture(5, subject_id=None),
        capture(6, subject_id=None, tag_left="-", tag_right="-"),
        capture(7, None, subject_id=None),
    ]
    expected = [(5, 103, 3, 3), (6, None, None, None), (7, None, None, None)]
    assert_same_rows(run(jobs.recover_missing_subjects, captures=captures), expected)


CAPTURES_WITH_COMMENTS = [
    capture(1, date(2008, 6, 1), comments="P1111 0930 P2222 P3333 p3333"),
    capture(2, date(2015, 6, 1), comments="PV H1234, H1235 PT 9:30"),
    capture(3, date(2015, 6, 1), comments="tube h777, AB1234, H12"),
    capture(4, date(2015, 6, 1), comments="PV lost"),
    capture(5, date(2015, 6, 1), comments=""),
    capture(6, None, comments="Scat H500"),
]


def test_mentions_that_extraction_misses(run):
    expected = [
        (1, "P3333", 2008, "label_skipped"),
        (2, "H1235", 2015, "label_skipped"),
        (3, "H777", 2015, "capture_skipped"),
        (6, "H500", None, "other_year"),
    ]
    assert_same_rows(
        run(jobs.missed_vial_mentions, captures=CAPTURES_WITH_COMMENTS), expected
    )


def test_coverage_of_the_grammars(run):
    expected = [
        (2008, 1, 1, 1, 0, 0, 0),
        (2015, 4, 3, 0, 1, 1, 1),
        (None, 1, 1, 0, 1, 0, 0),
    ]
    assert_same_rows(
        run(jobs.extraction_coverage, captures=CAPTURES_WITH_COMMENTS), expected
    )


def test_sheets_against_the_database(run):
    listed = [(2008, "p1111, P9"), (2008, " P1111"), (2012, "P2222"), (2009, "K1")]
    found = run(
        jobs.sheet_database_crosscheck,
        captures=CAPTURES_WITH_COMMENTS,
        captures_2012=[
            capture(n, date(2012, 6, 1), vial_id=v) for n, v in enumerate(["k1 ", " "])
        ],
        sheet_2009_2011=[
            sample(n, sheet_year=y, vial_id=v) for n, (y, v) in enumerate(listed)
        ],
    )
    expected = [
        (2008, "P1111", 1, 2, "both"),
        (2008, "P2222", 1, 0, "database_only"),
        (2008, "P9", 0, 1, "sheet_only"),
        (2012, "P2222", 0, 1, "sheet_only"),
        (2012, "K1", 1, 0, "database_only"),
    ]
    assert_same_rows(found, expected)


def test_where_times_come_from(run):
    entries = [("9:30", None), ("9:59", "(14:00)"), ("9:60", None), (None, "(14:05)")]
    entries += [(None, "(299g)"), (None, "calm")]
    samples = [
        sample(n, raw_time=time, comments=text)
        for n, (time, text) in enumerate(entries)
    ]
    expected = [
        ("recorded", 9, 2),
        ("recorded", -1, 1),
        ("guessed", 14, 1),
        ("guessed", -1, 1),
    ]
    found = run(jobs.vial_time_audit, captures=[capture(1)], sheet_2010=samples)
    assert_same_rows(found, [(2010, *row) for row in [*expected, ("missing", -1, 1)]])


def test_gaps_in_label_series(run):
    found = run(
        jobs.vial_series_gaps,
        sheet_2010=[
            sample(n, vial_id=v)
            for n, v in enumerate(["A1, a002", "A6", "A6", "B9", "A-3"])
        ],
        sheet_2007=[sample(1, vial_id=" A8 ")],
    )
    assert_same_rows(found, [("A", 3, 5, 3), ("A", 7, 7, 1)])


def test_effort_adds_up_over_years_and_grids(run):
    captures = [
        capture(1, date(2008, 6, 1), comments="P1111 P2222"),
        capture(2, date(2008, 6, 2), comments="P3333 one"),
        capture(3, date(2008, 6, 3), comments="P3333 other", subject_id=None),
        capture(4, date(2015, 6, 1), comments="PV H1234", subject_id=101),
        capture(5, None, grid=None, subject_id=101),
    ]
    expected = [
        ("grid_year", "G", 2008, 3, 1, 2, 2, 1),
        ("grid_year", "G", 2015, 1, 1, 1, 1, 1),
        ("grid_year", None, None, 1, 0, 0, 1, 0),
        ("grid", "G", None, 4, 2, 3, 2, 1),
        ("grid", None, None, 1, 0, 0, 1, 0),
        ("total", None, None, 5, 2, 3, 2, 1),
    ]
    assert_same_rows(run(jobs.sampling_effort_rollup, captures=captures), expected)


def test_conflicts_are_traced_to_their_entries(run):
    found = run(
        jobs.vial_conflict_origins,
        captures=[capture(1), capture(2, date(2008, 6, 1), comments="P1111")],
        captures_2012=[capture(3, date(2012, 6, 1), vial_id="P1111")],
        sheet_2010=[sample(4, vial_id="P1111"), sample(5), sample(6, vial_id="V5")],
    )
    expected = [
        (1, "sheet_2010", "a", 5, "unique"),
        (2, "captures", None, None, None),
        (3, "captures_2012", None, None, None),
    ]
    origin = ["capture_id", "source_table", "source_file", "source_row", "match_rule"]
    assert_same_rows(found.select(origin), expected)


def test_delivered_records_are_held_against_their_captures(spark, tmp_path):
    cited = [
        (None, 101, 2010),
        (9, 101, 2010),
        (1, 7, 2012),
        (1, 101, 2012),
        (2, 102, 2012),
    ]
    cited += [(1, None, None), (3, 5, 1999), (3, 5, 1999)]
    source = write_tables(
        tmp_path,
        captures=[capture(1), capture(3, None, subject_id=None)],
        captures_2012=[capture(n, date(2012, 6, 1)) for n in (1, 2, 3)],
        vial_records=[
            dict(zip(("capture_id", "subject_id", "year"), own)) for own in cited
        ],
    )
    statuses = [
        "no_capture",
        "unknown_capture",
        "other_subject",
        "other_year",
        *["ok"] * 4,
    ]
    found = jobs.validate_vial_records(spark, source, tmp_path)
    columns = ["capture_id", "subject_id", "year"]
    assert_same_rows(
        found.select(*columns, "status"), [(*c, s) for c, s in zip(cited, statuses)]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/valid_vials").select(columns), cited[4:]
    )
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine/vial_records")
    assert_same_rows(quarantine.select("status"), zip(statuses[:4]))
