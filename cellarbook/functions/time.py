"""Time conversions used by the staging jobs.

Three kinds of time appear in the feeds: ISO-8601 UTC instants, epoch
milliseconds and naive local wall-clock text. Jobs run with the session time
zone set to UTC (see :func:`cellarbook.session.use_utc`), so a ``timestamp``
column holds the instant and ``timestamp_ntz`` a wall-clock reading.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_instant(text: Column) -> Column:
    """ISO-8601 text with an offset (``...Z``) as a ``timestamp`` instant."""
    return F.try_to_timestamp(text)


def local_wall_clock(text: Column, tz: str) -> Column:
    """ISO-8601 UTC text as the wall-clock time in ``tz`` (``timestamp_ntz``)."""
    utc_clock = utc_instant(text).cast("timestamp_ntz")
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_clock)


def naive_wall_clock(text: Column) -> Column:
    """Local date-time text as ``timestamp_ntz``; any offset in it is ignored."""
    return text.try_cast("timestamp_ntz")


def epoch_ms_to_instant(ms: Column) -> Column:
    """Epoch milliseconds, divided by 1000 and rounded down, as an instant."""
    millis = ms.try_cast("bigint")
    return F.timestamp_seconds(F.floor(millis / F.lit(1000)))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(ts)
