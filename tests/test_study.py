"""Tests that a study's seasons, marker words, headers and matching rules are configurable."""

from dataclasses import replace
from datetime import date

from samplelink import jobs
from samplelink.functions.grammar import MarkedGrammar
from samplelink.operators.extraction import CommentPeriod
from samplelink.study import LAYOUT_2007, LAYOUT_2010, SAME_WEIGHT, DEFAULT_STUDY
from tests.comparing import assert_same_rows
from tests.tables import write_tables
from tests.workbooks import build_inline_string_rows, build_workbook

DAY = date(2018, 6, 1)


def test_new_season_with_custom_marker_word(spark, tmp_path):
    captures = [
        dict(capture_id=1, capture_date=DAY, comments="Tube K123 and K124 pt 9:30")
    ]
    source = write_tables(tmp_path, captures=captures, captures_2012=[])
    tube_period = CommentPeriod((2018,), MarkedGrammar(note="(?i)tube", marker="tube"))
    study = replace(
        DEFAULT_STUDY, comment_periods=(*DEFAULT_STUDY.comment_periods, tube_period)
    )
    vials_df = jobs.vials_database(spark, source, study=study).select(
        "vial_id", "sample_time"
    )
    assert_same_rows(vials_df, [("K123", 930), ("K124", 930)])


def test_layouts_for_same_year_apply_their_own_rules(spark, tmp_path):
    capture = dict(subject_id=1, capture_date=DAY, locy="1.0")
    sample = dict(sample_id=1, sample_date=DAY, locx="A", locy="1.0", weight=250.0)
    source = write_tables(
        tmp_path,
        captures=[
            capture | dict(capture_id=1, locx="1.0", comments="ok"),
            capture | dict(capture_id=2, wgt=250.0, comments="handled"),
        ],
        sheet_2007=[sample | dict(vial_id="NO1", raw_time="14:05:00")],
        sheet_2010=[
            sample | dict(vial_id="NO2"),
            sample | dict(sample_id=2, vial_id="Spare"),
        ],
    )
    weight_rules = replace(
        LAYOUT_2010.rules, years=(2018,), tie_breakers=(SAME_WEIGHT,)
    )
    layouts = (
        replace(
            LAYOUT_2007,
            rules=replace(LAYOUT_2007.rules, years=(2018,)),
            time_style="twelve_hour",
        ),
        replace(LAYOUT_2010, rules=weight_rules),
    )
    vials_df = jobs.vials_external(
        spark,
        source,
        study=replace(DEFAULT_STUDY, layouts=layouts, placeholder="spare"),
    )
    assert_same_rows(
        vials_df.select("vial_id", "capture_id", "sample_time"),
        [("NO1", 1, None), ("NO2", 2, None)],
    )


def test_custom_sheet_name_and_headers(spark, tmp_path):
    sheets = {
        "Notes": "",
        "Final": build_inline_string_rows(
            [["Vial", "Lab's tube", "Grid"], ["x", "K1", "G"]]
        ),
    }
    files = [dict(file_id=1, file_name="lab.xlsx", content=build_workbook(sheets))]
    source = write_tables(tmp_path, lab_files=files)
    samples_df = jobs.ingest_workbooks(
        spark, source, sheet_name="Final", headers={"vial_id": ["Lab's tube"]}
    )
    assert_same_rows(samples_df.select("vial_id", "grid"), [("K1", "G")])
