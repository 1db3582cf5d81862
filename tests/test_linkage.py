"""Example-based tests for record linkage. Each case uses its own grid value for isolation."""

from dataclasses import replace
from datetime import date

import pytest

from samplelink import jobs
from samplelink.plans.links.deciding import AmbiguousLinkError
from samplelink.study import LAYOUTS, DEFAULT_STUDY
from tests.tables import write_tables

# Each case is (year, sample overrides, per-capture overrides, expected (rule, tier, capture index)).
CASES = {
    "both tags beat one": (2010, {}, [{"tag_right": "X"}, {}], ("unique", 1, 1)),
    "left beats right": (
        2010,
        {},
        [{"tag_left": "X"}, {"tag_right": "X"}],
        ("unique", 2, 1),
    ),
    "right tag alone": (2010, {"tag_left": "X"}, [{}], ("unique", 3, 0)),
    "other observer": (2010, {"obs": "X"}, [{}], ("unmatched", None, None)),
    "no subject": (2010, {}, [{"subject_id": None}], ("unmatched", None, None)),
    "missing tags match": (
        2010,
        {"tag_right": None},
        [{"tag_right": None}],
        ("unique", 1, 0),
    ),
    "missing tag outranks a real one": (
        2010,
        {"tag_left": None},
        [{}, {"tag_left": None, "tag_right": "X"}],
        ("unique", 2, 1),
    ),
    "location first": (
        2010,
        {},
        [{"locx": "9.0"}, {"comments": "x"}],
        ("location", 1, 1),
    ),
    "rules do not narrow": (
        2010,
        {},
        [{"comments": "x"}, {"comments": "x"}, {"locx": "9.0"}],
        ("comment", 1, 2),
    ),
    "weight": (2010, {}, [{"wgt": 1.0}, {}], ("weight", 1, 1)),
    "missing weights differ": (
        2010,
        {"weight": None},
        [{}, {"wgt": None}],
        ("fallback", 1, 0),
    ),
    "released": (
        2010,
        {"comments": "lab"},
        [{"comments": "RELEASED"}, {}, {"comments": None}],
        ("exclusion", 1, 1),
    ),
    "comments need both tags": (
        2010,
        {"tag_right": "X"},
        [{"comments": "x"}, {}],
        ("fallback", 2, 0),
    ),
    "two exact fits": (2006, {}, [{}, {}], ("violation", 1, None)),
    "no comment to go by": (
        2006,
        {"comments": None},
        [{"comments": None}],
        ("unmatched", None, None),
    ),
    "one tag is not enough": (
        2006,
        {"tag_right": "X"},
        [{}],
        ("unmatched", None, None),
    ),
    "lone handled capture": (2007, {}, [{"comments": "handled"}], ("unique", 1, 0)),
    "handled one drops": (2007, {}, [{"comments": "hndld"}, {}], ("keyword", 1, 1)),
    "all drop": (
        2007,
        {},
        [{"comments": "handled"}, {"comments": None}],
        ("pruned", 1, None),
    ),
    "case matters": (2007, {}, [{"comments": "Handled"}, {}], ("violation", 1, None)),
}


@pytest.fixture(scope="module")
def cases(tmp_path_factory):
    tables = {f"sheet_{name}": [] for name in ("2006", "2007", "2009_2011", "2010")}
    tables |= {"captures": [], "captures_2012": []}
    for case_index, (name, (year, sample_overrides, captures, _)) in enumerate(
        CASES.items()
    ):
        common_fields = dict(
            grid=name, obs="AB", tag_left="L", tag_right="R", locy="1.0", comments="ok"
        )
        day = date(year, 6, 1)
        sample_fields = dict(
            sample_id=case_index,
            sample_date=day,
            vial_id="V1",
            locx="B.5",
            weight=250.0,
        )
        tables[f"sheet_{year}"].append(common_fields | sample_fields | sample_overrides)
        for capture_index, capture_overrides in enumerate(captures):
            capture_fields = dict(
                capture_id=case_index * 10 + capture_index,
                subject_id=1,
                capture_date=day,
            )
            tables["captures"].append(
                common_fields
                | capture_fields
                | dict(locx="2.5", wgt=250.0)
                | capture_overrides
            )
    return write_tables(tmp_path_factory.mktemp("cases"), **tables)


@pytest.fixture(scope="module")
def decisions(spark, cases):
    return {
        list(CASES)[row.sample_id]: row
        for row in jobs.link_decisions(spark, cases).collect()
    }


@pytest.mark.parametrize("name", CASES)
def test_link_decision_has_expected_rule_tier_and_capture(decisions, name):
    row = decisions[name]
    capture_index = (
        None if row.capture_id is None else row.capture_id - row.sample_id * 10
    )
    assert (row.match_rule, row.match_tier, capture_index) == CASES[name][-1]


@pytest.mark.parametrize(
    "job", [jobs.vials_2006, jobs.vials_2007, jobs.link_uniqueness_violations]
)
def test_strict_job_raises_on_violation_and_writes_report(spark, cases, tmp_path, job):
    violating_ids = [
        str(n) for n, case in enumerate(CASES.values()) if case[-1][0] == "violation"
    ]
    with pytest.raises(
        AmbiguousLinkError, match=f"sample ({'|'.join(violating_ids)}) of layout 200"
    ):
        job(spark, cases, tmp_path, strict=True)
    assert spark.read.csv(str(tmp_path / "report_violations"), header=True).count() >= 2


@pytest.mark.parametrize("job", [jobs.vials_external, jobs.vials_final])
def test_strict_stage_writes_no_vials_on_violation(spark, cases, tmp_path, job):
    with pytest.raises(AmbiguousLinkError):
        job(spark, cases, tmp_path, study=replace(DEFAULT_STUDY, strict=True))
    assert not list(tmp_path.glob("vials_*"))


def test_strict_job_passes_without_violations(spark, empty_source):
    assert jobs.link_uniqueness_violations(spark, empty_source, strict=True).isEmpty()


def test_violations_on_skewed_key_avoid_join_explosion(spark, tmp_path):
    # Joining before filtering would produce 3.6 billion pairs here.
    day, ids = date(2007, 6, 1), range(60_000)
    sheets = {layout.table: [] for layout in LAYOUTS}
    sheets["sheet_2007"] = [
        dict(sample_id=n, sample_date=day, vial_id="V") for n in ids
    ]
    captures = [
        dict(
            capture_id=n,
            subject_id=n,
            capture_date=day,
            comments="ok" if n < 2 else "handled",
        )
        for n in ids
    ]
    source = write_tables(tmp_path, captures=captures, **sheets)
    violations_df = jobs.link_uniqueness_violations(spark, source)
    counts = violations_df.groupBy("capture_id", "remaining_count").count().collect()
    assert sorted(counts) == [(0, 2, 60_000), (1, 2, 60_000)]
    assert jobs.vials_external(spark, source).isEmpty()
