"""Reporting periods as plain dates.

Report jobs take an ``as_of`` date, so every period bound is a constant known
before the query is planned. Passing bounds as literals lets Spark push the
date filters into the scans and fold them into the conditional aggregates.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


def add_months(d: dt.date, months: int) -> dt.date:
    """``d`` moved by whole months; a day past the month's end clamps to its last day."""
    y, m = divmod(d.month - 1 + months, 12)
    year, month = d.year + y, m + 1
    for day in (d.day, 30, 29, 28):
        try:
            return dt.date(year, month, min(d.day, day))
        except ValueError:
            continue
    raise ValueError(d)


def years_back(d: dt.date, years: int = 1) -> dt.date:
    """Same day ``years`` earlier; 29 February becomes 28 February."""
    return add_months(d, -12 * years)


def month_start(d: dt.date) -> dt.date:
    return d.replace(day=1)


def month_end(d: dt.date) -> dt.date:
    return add_months(month_start(d), 1) - dt.timedelta(days=1)


def week_start(d: dt.date) -> dt.date:
    """Monday of ``d``'s week."""
    return d - dt.timedelta(days=d.weekday())


def fiscal_year_start(d: dt.date, s: int) -> dt.date:
    """First day of the fiscal year (start month ``s``) containing ``d``."""
    year = d.year if d.month >= s else d.year - 1
    return dt.date(year, s, 1)


def fiscal_year_end(d: dt.date, s: int) -> dt.date:
    return add_months(fiscal_year_start(d, s), 12) - dt.timedelta(days=1)


def fiscal_year(d: dt.date, s: int) -> int:
    """Fiscal year number: the calendar year in which it ends."""
    return fiscal_year_end(d, s).year


def fiscal_quarter_start(d: dt.date, s: int) -> dt.date:
    start = fiscal_year_start(d, s)
    months = (d.year - start.year) * 12 + d.month - start.month
    return add_months(start, (months // 3) * 3)


@dataclass(frozen=True)
class Window:
    """A closed date range ``[start, end]``."""

    start: dt.date
    end: dt.date

    def shifted_back(self, years: int = 1) -> "Window":
        """Both ends moved back by whole years (no weekday realignment)."""
        return Window(years_back(self.start, years), years_back(self.end, years))


def to_date_windows(as_of: dt.date, s: int) -> dict[str, Window]:
    """Today, week, month and fiscal year to date, each ending at ``as_of``."""
    return {
        "today": Window(as_of, as_of),
        "wtd": Window(week_start(as_of), as_of),
        "mtd": Window(month_start(as_of), as_of),
        "fytd": Window(fiscal_year_start(as_of, s), as_of),
    }
