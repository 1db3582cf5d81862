"""Regex grammars for the two formats observers used to record vials in capture comments.

Patterns are matched against lowercased comments, and vial ids are returned in uppercase. To support
a season with different conventions, create a grammar that overrides the relevant fields.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, lower, regexp_extract_all, upper

from samplelink.functions.text import extract_first_group

# Matches manually entered times such as 930, 9:30, 9h30 or 1:15 pm.
TIME_PATTERN = r"[0-2]?\d[h:]?\d\d\s?(?:[ap]m)?"


@dataclass(frozen=True)
class UnmarkedGrammar:
    """Grammar for standalone labels, optionally followed by a time: ``P1234 0930``."""

    label: str = r"p\d{4}"
    time_after_label: str = rf"[-;,:]?\s{{0,2}}({TIME_PATTERN})"

    def has_note(self, comments: Column) -> Column:
        return lower(comments).rlike(self.label)

    def labels(self, comments: Column) -> Column:
        return regexp_extract_all(lower(comments), lit(self.label), 0)

    def first_id(self, comments: Column) -> Column:
        return upper(get(self.labels(comments), 0))

    def second_id(self, comments: Column) -> Column:
        return upper(get(self.labels(comments), 1))

    def time_text(self, comments: Column) -> Column:
        return extract_first_group(
            lower(comments), f"(?:{self.label}){self.time_after_label}"
        )


@dataclass(frozen=True)
class MarkedGrammar:
    """Grammar for labels and times that follow marker keywords: ``PV H1234 and H1235 PT 9:30``.

    ``note`` is the only pattern matched against the original-case comments. It also matches notes
    without a label, such as ``PV lost``, which still indicate that a sample was taken.
    """

    note: str = r"(?i:pv)|Scat H"
    marker: str = r"pv|scat"
    first_label: str = r"[-:;]?\s{0,2}?([a-z]?\s?\d{3,5})"
    second_label: str = (
        r"[-:;]?\s{0,2}[a-z]?\s?\d{3,5}[;\s]{1,2}(?:and\s)?([a-z]\d{3,5})"
    )
    time_after_marker: str = rf"p[tr][-;,:]?\s{{0,2}}({TIME_PATTERN})"
    time_after_label: str = (
        rf"pv[-:;]?\s{{0,2}}[a-z]?\s?\d{{3,5}}[;,:\sa-z]{{1,6}}({TIME_PATTERN})"
    )

    def has_note(self, comments: Column) -> Column:
        return comments.rlike(self.note)

    def first_id(self, comments: Column) -> Column:
        return upper(
            extract_first_group(lower(comments), f"(?:{self.marker}){self.first_label}")
        )

    def second_id(self, comments: Column) -> Column:
        return upper(
            extract_first_group(
                lower(comments), f"(?:{self.marker}){self.second_label}"
            )
        )

    def marked_time_text(self, comments: Column) -> Column:
        return extract_first_group(lower(comments), self.time_after_marker)

    def time_text(self, comments: Column) -> Column:
        unmarked_time = extract_first_group(lower(comments), self.time_after_label)
        return coalesce(self.marked_time_text(comments), unmarked_time)


Grammar = UnmarkedGrammar | MarkedGrammar
