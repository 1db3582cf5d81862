"""Helpers for trimming, matching and cleaning manually entered text."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    translate,
    upper,
)

BLANKS = " \t"
WHITESPACE = " \t\r\n"


def sql_text(value: str) -> str:
    """Quote and escape ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def trim_blanks(text: Column | str, trim_chars: str = BLANKS) -> Column:
    """Trim spaces and tabs; Spark's default ``trim`` does not remove tabs."""
    return btrim(text, lit(trim_chars))


def clean_field(text: Column | str, null_text: str = "NA") -> Column:
    """Trim a CSV field, returning null if the result is empty or equals ``null_text``."""
    return nullif(nullif(trim_blanks(text), lit("")), lit(null_text))


def extract_first_group(text: Column | str, pattern: str) -> Column:
    """Extract group 1 of the first match, returning null instead of an empty string."""
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def full_match_or_null(text: Column | str, pattern: str) -> Column:
    """Return the string if it fully matches ``pattern``, otherwise null."""
    return extract_first_group(text, rf"\A({pattern})\z")


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def serial_label(text: Column | str, padding: str = " ") -> Column:
    """Strip padding from an ear tag or vial label (letters followed by digits) and uppercase it.

    Other values, such as ``-``, ``RIP`` or ``spare``, are not identifiers and become null.
    """
    return upper(
        extract_first_group(text, rf"\A[{padding}]*([A-Za-z]+[0-9]+)[{padding}]*\z")
    )


def word_set(text: Column | str) -> Column:
    """Return the distinct ASCII alphanumeric tokens, lowercased and sorted."""
    normalized = lower(regexp_replace(text, "[^A-Za-z0-9]+", " "))
    return sort_array(array_distinct(array_remove(split(normalized, " "), "")))
