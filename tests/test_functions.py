"""Example-based tests for the column expressions."""

from datetime import date

import pytest
from pyspark.sql.functions import array, col

from samplelink.functions import clock
from samplelink.functions.coordinates import grid_coordinate
from samplelink.functions.dates import in_years, sheet_date
from samplelink.functions.grammar import UnmarkedGrammar, MarkedGrammar
from samplelink.functions.numbers import (
    decimal_number,
    parse_truncated_int,
    whole_number,
)
from samplelink.functions.text import clean_field, serial_label, word_set
from tests.tables import make_df


def make_id_extractor(grammar):
    return lambda text: array(grammar.first_id(text), grammar.second_id(text))


def make_time_extractor(grammar):
    return lambda text: clock.parse_time_lenient(grammar.time_text(text))


EXAMPLES = {
    "bare ids": (
        make_id_extractor(UnmarkedGrammar()),
        {
            "P1234 0930": ["P1234", None],
            "p1234 p1235 p1236": ["P1234", "P1235"],
            "trap12345": ["P1234", None],
            "p123": [None, None],
        },
    ),
    "bare ids of another series": (
        make_id_extractor(UnmarkedGrammar(label=r"q\d{2}|z\d")),
        {"P1234 Z1 q123": ["Z1", "Q12"]},
    ),
    "bare time": (
        make_time_extractor(UnmarkedGrammar()),
        {"P1234 0930": 930, "p1234 p1235, 1:15 pm": 1315, "p1234 at 930": None},
    ),
    "marked ids": (
        make_id_extractor(MarkedGrammar()),
        {
            "PV H1234 PT 9:30": ["H1234", None],
            "pv: h1234; j1235": ["H1234", "J1235"],
            "Scat H123 and H124": ["H123", "H124"],
            "PV H1234, H1235": ["H1234", None],
            "PV 1234 1235": [" 1234", None],
            "pv h 1234": ["H 1234", None],
            "pv123456": ["12345", None],
            "PV lost": [None, None],
        },
    ),
    "ids after another marker": (
        make_id_extractor(MarkedGrammar(marker="tube")),
        {"PV H1; Tube K123 K124": ["K123", "K124"]},
    ),
    "marked time": (
        make_time_extractor(MarkedGrammar()),
        {
            "PV H1234 PT 9:30": 930,
            "pr-1h15pm": 1315,
            "PV H1234 at 10h45": 1045,
            "PV H1234 0800 pt 0915": 915,
            "Scat H1234 0930": None,
            "PV H1234 H1235": 1235,
        },
    ),
    "clock text": (
        lambda text: clock.format_time(clock.parse_time_lenient(text)),
        {
            "9:30": "0930",
            "1:15 PM": "1315",
            "12:30pm": "1230",
            "12:30am": "1230",
            "00:45": "45",
            "3pm": "1203",
            "29:99": "2999",
            "9:30:00": "93000",
            "1:15pm ": "0115",
            "1:15pm\n": "0115",
            "2147483648": None,
            "none": None,
            None: None,
        },
    ),
    "formatted time": (
        clock.formatted_time,
        {
            "1:05 PM": 1305,
            "1:05PM": 1305,
            "12:30 AM": 30,
            "12:30 pm or so": 1230,
            "14:05:00": 1405,
            "1:05:00 PM": 105,
            "14:05": None,
            "13:05 PM": None,
            "24:00:00": None,
        },
    ),
    "colon time": (
        clock.colon_time,
        {"9:30": 930, " 930 ": 930, "0.396": 0, "9:30:00": None},
    ),
    "numeric time": (
        clock.numeric_time,
        {
            "930.7": 930,
            "-1.9": -1,
            "9.3e2": 930,
            "12d": None,
            "3e9": None,
            "Infinity": None,
        },
    ),
    "time in parentheses": (
        clock.time_in_parentheses,
        {
            "calm (9:30)": 930,
            "(10:30:15)": 1030,
            "(1:15pm)": 115,
            "(250g)": 250,
            "(9:30": None,
            "(9:30\n)": None,
            "(:::)": None,
        },
    ),
    "coordinate": (
        grid_coordinate,
        {
            "3": "3.0",
            "2.25": "2.2",
            "0.15": "0.2",
            "2.25" + "0" * 60 + "1": "2.3",
            "-0.04": "0.0",
            "B.5": "2.5",
            "\tz ": "26.0",
            "1234567890": None,
            "999999999.94": "999999999.9",
            "999999999.95": None,
            "-999999999.99": None,
            "?": None,
        },
    ),
    "sheet date": (
        sheet_date,
        {
            "2010-06-01": date(2010, 6, 1),
            "25569.9": date(1970, 1, 1),
            "61": date(1900, 3, 1),
            "2958465": date(9999, 12, 31),
            "60": None,
            "2958466": None,
            "2010-02-30": None,
            "2010-6-1": None,
        },
    ),
    "whole number": (
        whole_number,
        {"+07": 7, "7.0": None, " 7": None, "2147483648": None},
    ),
    "decimal number": (
        decimal_number,
        {"250": 250, ".5": 0.5, "1e999": None, "0x1p3": None},
    ),
    "field": (
        clean_field,
        {" a\t": "a", "\na": "\na", " NA ": None, "na": "na", "\t": None},
    ),
    "tag": (
        serial_label,
        {" ab12 ": "AB12", "AB12\t": None, "AB12\n": None, "RIP": None},
    ),
    "words": (word_set, {"Bag, in BAG 2é": ["2", "bag", "in"], "?!": [], None: None}),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("name", EXAMPLES)
def test_expression_returns_expected_values(spark, settings, name, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    function, expected = EXAMPLES[name]
    input_df = make_df(spark, "text string", [(text,) for text in expected])
    assert dict(input_df.select("text", function(col("text"))).collect()) == expected


@pytest.mark.parametrize("years", [[], [2008], [2011, 2008, 2009]])
def test_in_years_matches_only_dates_in_given_years(spark, years):
    days = [
        date(year, *month_day)
        for year in range(2007, 2013)
        for month_day in ((1, 1), (12, 31))
    ]
    input_df = make_df(spark, "day date", [(day,) for day in [*days, None]])
    actual = [row.day for row in input_df.filter(in_years("day", years)).collect()]
    assert actual == [day for day in days if day.year in years]


def test_parse_truncated_int_does_not_round_up_long_fractions(spark):
    nines = "9" * 30
    expected = {
        f"929.{nines}": 929,
        f"-00929.{nines}": -929,
        "2147483647.9999999999": 2147483647,
        f"9.29{nines}e2": 929,
        f"0.000{nines}E6": 999,
        f".{nines}": 0,
        f"1{'0' * 20}.5e-18": 100,
        "2147483648.0": None,
    }
    input_df = make_df(spark, "text string", zip(expected))
    assert (
        dict(input_df.select("text", parse_truncated_int("text")).collect()) == expected
    )
