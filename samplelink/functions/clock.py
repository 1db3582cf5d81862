"""Parse and format collection times, stored as ``HHMM`` integers (930 is 09:30).

Most parsers do not validate: ``29:99`` parses to 2999. This preserves what the observer recorded;
use ``is_valid_time`` to check the result.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_like,
    regexp_replace,
    when,
    zeroifnull,
)

from samplelink.functions.numbers import parse_truncated_int
from samplelink.functions.text import trim_blanks

TIME_12H_PATTERN = r"(?i)\A[ \t]*((?:0?[1-9]|1[0-2]):[0-5][0-9]) *[ap]m"
PM_PATTERN = r"(?i)\A[ \t]*[0-9:]+ *pm"
TIME_24H_PATTERN = r"\A[ \t]*((?:[01]?[0-9]|2[0-3]):[0-5][0-9]):[0-5][0-9]"
STRICT_TIME_PATTERN = r"\A([01]?[0-9]|2[0-3])(?:[:h.]?([0-5][0-9]))?(?: ?([ap])m)?\z"
PARENTHESIZED_TIME_PATTERN = r"\(([0-9:]{3,5}).*\)"


def _extract_digits(text: Column | str) -> Column:
    return nullif(regexp_replace(text, "[^0-9]+", ""), lit("")).try_cast("int")


def parse_time_lenient(text: Column | str) -> Column:
    """Parse all digits as one number, adjusting for a trailing pm: ``1h15pm`` becomes 1315."""
    number = _extract_digits(text)
    ends_with_pm = regexp_like(text, lit(r"(?i)pm\z"))
    return number + when(ends_with_pm & (number < 1200), 1200).otherwise(0)


def numeric_time(text: Column | str) -> Column:
    """Parse a time entered as a number: ``930``, ``0930`` or ``930.0``."""
    return parse_truncated_int(trim_blanks(text))


def colon_time(text: Column | str) -> Column:
    """Parse a number containing at most one colon: ``9:30``, but not ``9:30:00``."""
    return parse_truncated_int(regexp_replace(trim_blanks(text), r"\A([^:]*):", "$1"))


def twelve_hour_time(text: Column | str) -> Column:
    """Parse a valid 12-hour time such as ``1:05 PM`` from the start of the string."""
    pm_offset = when(regexp_like(text, lit(PM_PATTERN)), 1200).otherwise(0)
    return _extract_digits(regexp_extract(text, TIME_12H_PATTERN, 1)) % 1200 + pm_offset


def formatted_time(text: Column | str) -> Column:
    """Parse a valid time such as ``1:05 PM`` or ``13:05:00`` from the start of the string."""
    return coalesce(
        twelve_hour_time(text),
        _extract_digits(regexp_extract(text, TIME_24H_PATTERN, 1)),
    )


def parse_time_strict(text: Column | str) -> Column:
    """Parse the entire string as a valid time, e.g. ``9am``, ``12:30 AM``, ``9h30`` or ``0930``."""
    hour_str, minute_str, am_pm = (
        regexp_extract(lower(text), STRICT_TIME_PATTERN, n) for n in (1, 2, 3)
    )
    hour = hour_str.try_cast("int")
    minute = minute_str.try_cast("int")
    hour_24 = hour % 12 + when(am_pm == "p", 12).otherwise(0)
    return when(
        (am_pm != "") & hour.between(1, 12), 100 * hour_24 + zeroifnull(minute)
    ).when((am_pm == "") | (hour == hour_24), 100 * hour + minute)


def time_in_parentheses(comments: Column | str) -> Column:
    """Extract the leading digits inside parentheses: ``(9:30)`` becomes 930.

    Values that are not times can also match: ``(250g)`` becomes 250.
    """
    return _extract_digits(regexp_extract(comments, PARENTHESIZED_TIME_PATTERN, 1))


def format_time(time: Column) -> Column:
    """Format a time as a string, zero-padding it only if it has exactly three digits."""
    return concat(when(time.between(100, 999), "0").otherwise(""), time.cast("string"))


def is_valid_time(time: Column) -> Column:
    """Return whether the value is a valid ``HHMM`` time of day (false for null)."""
    return coalesce(time.between(0, 2359) & (time % 100 < 60), lit(False))


def hour_of_day(time: Column) -> Column:
    """Return the hour (0-23), or null if the time is invalid."""
    return when(is_valid_time(time), (time / 100).cast("int"))


def minute_of_day(time: Column) -> Column:
    """Return the minutes since midnight, or null if the time is invalid."""
    return hour_of_day(time) * 60 + time % 100
