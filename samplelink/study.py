"""Study configuration shared by all jobs: how vials were recorded in each season."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, lit

from samplelink.functions import clock
from samplelink.functions.dates import YearRange, in_years
from samplelink.functions.grammar import UnmarkedGrammar, MarkedGrammar
from samplelink.operators.cleaning import PLACEHOLDER
from samplelink.operators.deduplication import CONFLICT_COLUMNS
from samplelink.operators.extraction import CommentPeriod
from samplelink.operators.linkage import LinkRules, TieBreaker
from samplelink.sources.lab_files import FileRules

FIELD_DAY_KEY = ("grid", "sample_date")
OBSERVER_DAY_KEY = ("grid", "sample_date", "obs")
TAG_TIERS = (("tag_left", "tag_right"), ("tag_left",), ("tag_right",))
TIME_STYLES = {
    "numeric": clock.numeric_time,
    "colon": clock.colon_time,
    "twelve_hour": clock.twelve_hour_time,
    "formatted": clock.formatted_time,
}

# The two regexes match keywords that observers used for recaptures where no sample was taken.
SAME_LOCATION = TieBreaker("location", equal=("locx", "locy"))
SAME_COMMENT = TieBreaker("comment", equal=("comments",), first_tier_only=True)
SAME_WEIGHT = TieBreaker("weight", equal=("weight",))
NOT_EXCLUDED = TieBreaker(
    "exclusion", comments_without="(?i)releas|escape|handle", first_tier_only=True
)
NOT_HANDLED = TieBreaker("keyword", comments_without="handled|hndld")


@dataclass(frozen=True)
class SheetLayout:
    """A lab sheet format, loaded as the table ``sheet_<name>``.

    A row is eligible for linking if ``year_column`` (a date or a year) falls within ``rules.years``
    and, when ``needs_vial_id`` is set, it has a vial ID. ``borrows_comments`` publishes the
    capture's comments for sheets that have none. ``files`` describes the layout's raw files.
    """

    name: str
    files: FileRules
    rules: LinkRules
    time_style: str
    year_column: str | None
    needs_vial_id: bool = True
    borrows_comments: bool = False

    @property
    def table(self) -> str:
        return f"sheet_{self.name}"

    def sample_time(self) -> Column:
        return TIME_STYLES[self.time_style]("raw_time")

    def is_due(self) -> Column:
        """Return whether a sheet row is eligible for linking. Null counts as false."""
        is_eligible = isnotnull("vial_id") if self.needs_vial_id else lit(True)
        if self.year_column == "sample_date":
            return is_eligible & in_years("sample_date", self.rules.years)
        if self.year_column:
            return is_eligible & col(self.year_column).isin(*self.rules.years)
        return is_eligible


_DETAILED_RULES = LinkRules(
    years=(),
    block=OBSERVER_DAY_KEY,
    tiers=TAG_TIERS,
    tie_breakers=(SAME_LOCATION, SAME_COMMENT, SAME_WEIGHT, NOT_EXCLUDED),
    fallback=True,
)

LAYOUT_2006 = SheetLayout(
    name="2006",
    files=FileRules("lab_2006_"),
    rules=LinkRules(
        years=(2006,),
        block=FIELD_DAY_KEY,
        tiers=(("tag_left", "tag_right", "comments"),),
        capture_filter="comments != ''",
    ),
    time_style="numeric",
    year_column="sample_date",
    needs_vial_id=False,
)
LAYOUT_2007 = SheetLayout(
    name="2007",
    files=FileRules("lab_2007_"),
    rules=LinkRules(
        years=(2007,), block=FIELD_DAY_KEY, tiers=TAG_TIERS, tie_breakers=(NOT_HANDLED,)
    ),
    time_style="formatted",
    year_column="sample_date",
    borrows_comments=True,
)
LAYOUT_2009_2011 = SheetLayout(
    name="2009_2011",
    files=FileRules("lab_2008-12_"),
    rules=replace(_DETAILED_RULES, years=(2009, 2011)),
    time_style="numeric",
    year_column="sheet_year",
)
LAYOUT_2010 = SheetLayout(
    name="2010",
    files=FileRules("lab_2010_"),
    rules=replace(_DETAILED_RULES, years=(2010,)),
    time_style="colon",
    year_column=None,
)

# Early layouts require a unique match; detailed layouts also include observer, location and weight.
EARLY_LAYOUTS = (LAYOUT_2006, LAYOUT_2007)
DETAILED_LAYOUTS = (LAYOUT_2009_2011, LAYOUT_2010)
LAYOUTS = EARLY_LAYOUTS + DETAILED_LAYOUTS


def get_rules_by_layout(layouts: Iterable[SheetLayout]) -> dict[str, LinkRules]:
    return {layout.name: layout.rules for layout in layouts}


BARE_PERIOD = CommentPeriod((2008,), UnmarkedGrammar())
MARKED_PERIOD = CommentPeriod((2014, 2015, 2016, 2017), MarkedGrammar())
VIAL_COLUMN_YEARS = (2012,)


@dataclass(frozen=True)
class StudyConfig:
    """All settings that determine the published vial table.

    With ``strict``, the job fails if a sample that requires a unique match does not have one.
    Otherwise the sample is reported and excluded.
    """

    comment_periods: tuple[CommentPeriod, ...] = (BARE_PERIOD, MARKED_PERIOD)
    column_years: tuple[int, ...] = VIAL_COLUMN_YEARS
    layouts: tuple[SheetLayout, ...] = LAYOUTS
    placeholder: str = PLACEHOLDER
    conflict_on: tuple[str, ...] = CONFLICT_COLUMNS
    strict: bool = False

    @property
    def years(self) -> YearRange | None:
        """The year range covering all seasons whose captures can produce a vial."""
        layout_years = [year for layout in self.layouts for year in layout.rules.years]
        comment_years = [
            year for period in self.comment_periods for year in period.years
        ]
        return YearRange.spanning([*layout_years, *comment_years, *self.column_years])


DEFAULT_STUDY = StudyConfig()
