"""Business parameters shared by all jobs.

Every job takes an explicit ``as_of`` date instead of reading the clock, so
a rerun over the same inputs gives the same answer.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    # Month in which the fiscal year starts; the fiscal year is named for the
    # calendar year it ends in.
    fiscal_start_month: int = 7
    # Wall-clock zone of the business; commerce instants are converted to it.
    business_tz: str = "America/Los_Angeles"
    # First day of the daily revenue table.
    history_floor: dt.date = dt.date(2023, 7, 1)
    # Range of the calendar dimension.
    calendar_start: dt.date = dt.date(2015, 1, 1)
    calendar_end: dt.date = dt.date(2035, 12, 31)
    # KPI dashboard: days of daily facts scanned and extra as-of dates rebuilt.
    dashboard_lookback_days: int = 730
    dashboard_backfill_days: int = 1
    # Late-update lookback of incremental fact refreshes.
    late_lookback_days: int = 3
    # Floor used when an incremental target is still empty.
    empty_load_floor: dt.date = dt.date(2000, 1, 1)
    # Home state for shipping routes in the accounting export.
    home_state: str = "CA"
    # Domain of house accounts whose sales are reported separately.
    house_account_domain: str = "@nocount.com"


DEFAULT_SETTINGS = Settings()

# Reporting date used by the registered example jobs.
DEFAULT_AS_OF = dt.date(2025, 3, 15)
