"""Year range filters and spreadsheet date parsing."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, date_from_unix_date, expr, when

from samplelink.functions.numbers import parse_truncated_int
from samplelink.functions.text import full_match_or_null

# Serial numbers in Excel's 1900 date system. Values below 61 are unreliable because it incorrectly
# treats 1900 as a leap year.
MIN_DATE_SERIAL = 61
MAX_DATE_SERIAL = 2958465
UNIX_EPOCH_SERIAL = 25569


@dataclass(frozen=True)
class YearRange:
    """An inclusive range of years from ``first`` to ``last``, open-ended if ``last`` is None."""

    first: int
    last: int | None = None

    @classmethod
    def spanning(cls, years: Iterable[int]) -> Self | None:
        """Return the smallest range covering ``years``, or None if ``years`` is empty."""
        sorted_years = sorted(years)
        return cls(sorted_years[0], sorted_years[-1]) if sorted_years else None

    def condition(self, column: str, literal: str = "DATE'{}'") -> str:
        """Build a SQL predicate for this range; ``literal`` is the dialect's date literal format."""
        lower_bound = f"{column} >= {literal.format(f'{self.first:04}-01-01')}"
        if self.last is None:
            return lower_bound
        return (
            f"{lower_bound} AND {column} <= {literal.format(f'{self.last:04}-12-31')}"
        )


def in_years(column: str, years: Iterable[int]) -> Column:
    """Return whether a date falls in one of ``years``.

    Uses date range predicates because, unlike ``year(date) IN (...)``, they are pushed down to
    Parquet and JDBC scans.
    """
    years = set(years)
    start_years = sorted(year for year in years if year - 1 not in years)
    end_years = sorted(year for year in years if year + 1 not in years)
    predicates = [
        f"{column} BETWEEN DATE'{start:04}-01-01' AND DATE'{end:04}-12-31'"
        for start, end in zip(start_years, end_years)
    ]
    return expr(" OR ".join(predicates) or "false")


def sheet_date(text: Column | str) -> Column:
    """Parse a date from ``yyyy-MM-dd`` or a spreadsheet date serial number."""
    iso_date = full_match_or_null(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}").try_cast(
        "date"
    )
    serial = parse_truncated_int(text)
    epoch_days = when(
        serial.between(MIN_DATE_SERIAL, MAX_DATE_SERIAL), serial - UNIX_EPOCH_SERIAL
    )
    return coalesce(iso_date, date_from_unix_date(epoch_days))
