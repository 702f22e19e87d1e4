"""Fiscal-calendar columns.

A fiscal year is twelve months long and starts on the first day of a start
month ``s`` (1-12). It is named for the calendar year in which it ends, so with
a July start 2025-07-01 .. 2026-06-30 is FY2026.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fiscal_year_start(d: Column, s: int) -> Column:
    """First day of the fiscal year containing date ``d``."""
    return F.add_months(F.trunc(F.add_months(d, 1 - s), "year"), s - 1)


def fiscal_year_end(d: Column, s: int) -> Column:
    """Last day of the fiscal year containing ``d``."""
    return F.date_sub(F.add_months(fiscal_year_start(d, s), 12), 1)


def fiscal_year(d: Column, s: int) -> Column:
    """Fiscal year number: the calendar year in which the fiscal year ends."""
    return F.year(fiscal_year_end(d, s))


def fiscal_month(d: Column, s: int) -> Column:
    """Position of ``d``'s month within its fiscal year, 1..12."""
    return F.pmod(F.month(d) - F.lit(s), F.lit(12)) + F.lit(1)


def fiscal_quarter(d: Column, s: int) -> Column:
    """Fiscal quarter 1..4 of ``d``."""
    return F.floor((fiscal_month(d, s) - 1) / 3).cast("int") + 1


def fiscal_quarter_start(d: Column, s: int) -> Column:
    """First day of the fiscal quarter containing ``d``."""
    return F.add_months(fiscal_year_start(d, s), (fiscal_quarter(d, s) - 1) * 3)


def resolve_start_month(config: DataFrame | None, default: int = 7) -> int:
    """Start month from an optional config table ``(id, fiscal_start_month)``.

    The row with the lowest ``id`` wins when its value is set; otherwise the
    default applies. The config table holds a handful of rows, so reading one
    value back to the driver is cheap.
    """
    if config is None:
        return default
    row = config.orderBy(F.col("id").asc_nulls_last()).select("fiscal_start_month").first()
    if row is None or row[0] is None:
        return default
    return int(row[0])


def with_fiscal_periods(df: DataFrame, date_col: str, s: int) -> DataFrame:
    """Add fiscal year start, end, number, name, month and quarter of ``date_col``."""
    d = F.col(date_col)
    return df.withColumns(
        {
            "fiscal_year_start": fiscal_year_start(d, s),
            "fiscal_year_end_boundary": fiscal_year_end(d, s),
            "fiscal_year": fiscal_year(d, s),
            "fiscal_year_name": F.concat(F.lit("FY"), fiscal_year(d, s).cast("string")),
            "fiscal_month": fiscal_month(d, s),
            "fiscal_quarter": fiscal_quarter(d, s),
        }
    )
