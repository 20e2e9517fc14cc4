"""Date arithmetic for monthly data, independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


@dataclass(frozen=True)
class Period:
    """An inclusive range of months. ``first`` and ``last`` must each be the first day of a month."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first.day != 1 or self.last.day != 1 or self.first > self.last:
            raise ValueError(
                "a period runs forward from the first day of one month to that of another"
            )

    def __len__(self) -> int:
        return (
            (self.last.year - self.first.year) * 12
            + self.last.month
            - self.first.month
            + 1
        )

    @property
    def first_number(self) -> int:
        """The :func:`month_index` of the first month."""
        return self.first.year * 12 + self.first.month - 1

    def holds(self, month_col: str = "month_start") -> Column:
        """Return whether the month falls within the period."""
        return F.col(month_col).between(self.first, self.last)

    def months(self) -> Column:
        """Return an array of the start dates of all months in the period."""
        return F.transform(
            F.sequence(F.lit(0), F.lit(len(self) - 1)),
            lambda n: F.add_months(F.lit(self.first), n),
        )

    def elapsed(self, month_col: str = "month_start") -> Column:
        """Return the number of months since the start of the period."""
        return month_index(month_col) - self.first_number


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def parse_year_month(text: Column) -> Column:
    """Parse a ``YYYYMM`` string to the first day of that month. Returns null for any other input."""
    is_valid = text.rlike(r"\A(?!0000)[0-9]{4}(0[1-9]|1[0-2])\z")
    return F.when(
        is_valid,
        F.make_date(
            text.substr(1, 4).cast("int"), text.substr(5, 2).cast("int"), F.lit(1)
        ),
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(timestamp) / _MICROS_PER_DAY).cast("int")
    )
